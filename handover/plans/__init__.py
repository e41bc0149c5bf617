"""Definitions of the four reports, their reporting windows and the jobs that publish them."""
