"""Chat formatting for preference training: one prompt, and two completions with loss masks.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMPLETION_COLUMNS = ("chosen", "rejected")
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering chat turns. Defaults to the ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self, message: Column) -> Column:
        """Return the role header that precedes a turn's text."""
        return F.concat(F.lit(self.before_role), message.role, F.lit(self.after_role))

    def body(self, message: Column) -> Column:
        """Return a turn's text and end-of-turn marker, which is the part a model generates."""
        return F.concat(message.text, F.lit(self.end_of_turn))

    def render(self, messages: Column) -> Column:
        """Render an array of messages as a single string."""
        turns = F.transform(
            messages,
            lambda msg: F.concat(
                self.header(msg), self.body(msg), F.lit(self.after_turn)
            ),
        )
        return F.array_join(turns, "")


def collect_messages(turns: DataFrame) -> DataFrame:
    """Return one row per `conv_id`, with its `messages` (`role`, `text`) ordered by `turn`.

    Exact duplicates are removed. Distinct rows with the same `turn` are all kept, ordered by role
    and text, with nulls first. Turns with a null `conv_id` are dropped.
    """
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    messages = F.transform(sorted_turns, lambda message: message.dropFields("turn"))
    return (
        turns.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(messages.alias("messages"))
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Convert the message lists `chosen` and `rejected` into a prompt and two masked completions.

    The longest common prefix of the two lists is rendered as `prompt`, and its length is stored in
    `prompt_turns`. `chosen` and `rejected` become the rendered remainder of each list. Their masks,
    `chosen_mask` and `rejected_mask`, list the code point spans [`start`, `end`) included in the
    loss: the text and end marker of each turn by the trained role. A pair is `trainable` if both
    masks are non-empty, which is never true if the lists are equal or one is a prefix of the other.

    Null lists and texts are treated as empty, and null roles as the template's unknown role. Texts
    are not escaped or truncated. Each input row produces one output row. Other columns are
    preserved, except that any with the same name as an output column are overwritten.
    """
    cleaned_df = pairs.withColumns(
        {name: _fill_message_nulls(name, template) for name in _COMPLETION_COLUMNS}
    )
    with_prefix_df = cleaned_df.withColumn(
        "prompt_turns", _common_prefix_length(*map(F.col, _COMPLETION_COLUMNS))
    )
    prompt_turns = F.col("prompt_turns")
    output_columns = {"prompt": template.render(F.slice("chosen", 1, prompt_turns))}
    for name in _COMPLETION_COLUMNS:
        completion = F.slice(name, prompt_turns + 1, F.size(name))
        output_columns |= {
            name: template.render(completion),
            f"{name}_mask": _loss_spans(completion, template),
        }
    trainable = F.least(*(F.size(f"{name}_mask") for name in _COMPLETION_COLUMNS)) > 0
    return with_prefix_df.withColumns(output_columns).withColumn("trainable", trainable)


def _fill_message_nulls(messages_col: str, template: ChatTemplate) -> Column:
    def fill_nulls(message: Column) -> Column:
        role = F.coalesce(message.role, F.lit(template.unknown_role))
        return F.struct(
            role.alias("role"), F.coalesce(message.text, F.lit("")).alias("text")
        )

    return F.coalesce(F.transform(messages_col, fill_nulls), F.array())


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.length + F.length(template.header(message))
        end = start + F.length(template.body(message))
        with_span = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.role == template.trained_role, with_span).otherwise(
            acc.spans
        )
        return F.struct(
            (end + len(template.after_turn)).alias("length"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).cast("long").alias("length"),
        F.array().cast(_SPANS_TYPE).alias("spans"),
    )
    return F.aggregate(messages, initial, accumulate_spans).spans
