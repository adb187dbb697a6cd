"""Expressions for parsing a leg's encoded route.

A route is a ``->``-delimited list of sub-legs, one per link travelled. Each sub-leg has six
``/``-delimited tokens: direction, link, entry time, exit time, length in metres and link class.
Routes may be truncated or contain extra separators, so missing or unparseable tokens yield null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.clock import parse_timestamp
from tripmill.functions.numbers import parse_double

SUBLEG_SEPARATOR = "->"
TOKEN_SEPARATOR = "/"
TOKENS_PER_SUBLEG = 6


class Subleg:
    """Field accessors for a sub-leg's token array."""

    def __init__(self, tokens: Column | str):
        self.tokens = tokens

    @classmethod
    def parse(cls, text: Column | str) -> "Subleg":
        return cls(F.split(text, TOKEN_SEPARATOR))

    @property
    def direction(self) -> Column:
        return F.get(self.tokens, 0)

    @property
    def is_forward(self) -> Column:
        return self.direction == "1"

    @property
    def link(self) -> Column:
        return F.get(self.tokens, 1)

    @property
    def enter_time(self) -> Column:
        return parse_timestamp(F.get(self.tokens, 2))

    @property
    def exit_time(self) -> Column:
        return parse_timestamp(F.get(self.tokens, 3))

    @property
    def metres(self) -> Column:
        return parse_double(F.get(self.tokens, 4))


def split_route(route: Column | str) -> Column:
    """Split a route into sub-leg strings, keeping empty ones."""
    return F.split(route, SUBLEG_SEPARATOR)


def route_tokens(route: Column | str) -> Column:
    """Split a route into an array of token arrays, one per sub-leg."""
    return F.transform(split_route(route), lambda subleg: Subleg.parse(subleg).tokens)


def extract_links(sublegs: Column | str) -> Column:
    """Extract link IDs in order from ``route_tokens`` output, skipping sub-legs without a link token."""
    return F.array_compact(F.transform(sublegs, lambda tokens: Subleg(tokens).link))


def extract_lengths(sublegs: Column | str) -> Column:
    """Extract sub-leg lengths in metres from ``route_tokens`` output, null where unparseable."""
    return F.transform(sublegs, lambda tokens: Subleg(tokens).metres)


def total_length(lengths: Column | str) -> Column:
    """Sum the non-null lengths, returning null if there are none."""
    return F.aggregate(
        lengths,
        F.lit(None).cast("double"),
        lambda total, metres: F.coalesce(total + metres, total, metres),
    )


def route_metres(route: Column | str) -> Column:
    """Sum a route's parseable sub-leg lengths, returning null if there are none."""
    return total_length(extract_lengths(route_tokens(route)))


def route_start_text(route: Column | str) -> Column:
    """Return a leg's raw start time: the third token of the full route."""
    head = F.substring_index(route, TOKEN_SEPARATOR, 3)
    return F.get(F.split(head, TOKEN_SEPARATOR), 2)


def route_end_text(route: Column | str) -> Column:
    """Return a leg's raw end time: the third-to-last token of the full route."""
    tail = F.substring_index(route, TOKEN_SEPARATOR, -3)
    return F.try_element_at(F.split(tail, TOKEN_SEPARATOR), F.lit(-3))
