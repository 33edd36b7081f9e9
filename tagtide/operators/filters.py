"""Filter posts by subscription: languages, a bounding box and track terms."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exists, lit

from tagtide.functions.text import (
    HASH,
    has_all_tokens,
    has_hash,
    search_tokens,
    term_tokens,
)


class Box(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


@dataclass(frozen=True)
class Subscription:
    """Filter criteria for a job's posts. Omitted criteria are not applied.

    A post must be in one of the languages. With ``match="any"`` it must also match a track term
    or lie in the box; with ``match="all"`` it must do both.
    """

    languages: tuple[str, ...] = ()
    box: Box | None = None
    track: tuple[str, ...] = ()
    match: Literal["any", "all"] = "any"

    def __post_init__(self):
        if self.match not in ("any", "all"):
            raise ValueError(f"match must be 'any' or 'all', not {self.match!r}")


# Regions and subscriptions used by the standard jobs.
WIDE_BOX = Box(-130.0, -20.0, 100.0, 50.0)
NORTH_AMERICA_BOX = Box(-166.7, 9.1, -49.2, 72.2)
PRESETS = {
    "wide": Subscription(("en",), WIDE_BOX, (HASH,)),
    "wide_box": Subscription(("en",), WIDE_BOX),
    "north_america_tags": Subscription(("en",), NORTH_AMERICA_BOX, (HASH,)),
    "north_america": Subscription(("en",), NORTH_AMERICA_BOX),
    "english": Subscription(("en",)),
    "everything": Subscription(),
}


def in_box(box: Box | Column) -> Column:
    """Return whether ``lon`` and ``lat`` lie in the box, given as a ``Box`` or a struct column."""
    return col("lon").between(box.west, box.east) & col("lat").between(
        box.south, box.north
    )


def _matches_track_terms(terms: Sequence[str]) -> Column:
    # Check the bare '#' separately, because it needs no tokenization and can be pushed down.
    matches_hash = has_hash("text") if HASH in terms else lit(False)
    phrases = [term_tokens(lit(term)) for term in terms if term != HASH]
    if not phrases:
        return matches_hash
    return matches_hash | exists(
        array(search_tokens("text")),
        lambda post_tokens: exists(
            array(*phrases), lambda phrase: has_all_tokens(post_tokens, phrase)
        ),
    )


def matches_subscription(subscription: Subscription) -> Column:
    """Return whether a post matches the subscription."""
    conditions = []
    if subscription.box is not None:
        conditions.append(in_box(subscription.box))
    if subscription.track:
        conditions.append(_matches_track_terms(subscription.track))
    predicate = (
        reduce(or_ if subscription.match == "any" else and_, conditions)
        if conditions
        else lit(True)
    )
    if subscription.languages:
        return col("lang").isin(*subscription.languages) & predicate
    return predicate


def filter_subscription(posts: DataFrame, subscription: Subscription) -> DataFrame:
    """Keep posts that match the subscription."""
    return posts.filter(matches_subscription(subscription))


def filter_language(posts: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Keep posts whose ``lang`` exactly matches one of the language codes."""
    return filter_subscription(posts, Subscription(languages=tuple(languages)))


def filter_bbox(posts: DataFrame, box: Box) -> DataFrame:
    """Keep posts located within the bounding box."""
    return filter_subscription(posts, Subscription(box=box))


def filter_track(posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Keep posts that contain all words of at least one term, ignoring order and case."""
    return filter_subscription(posts, Subscription(track=tuple(terms)))


def english_texts(posts: DataFrame) -> DataFrame:
    """Keep English posts with non-null text, as required for sentiment analysis."""
    return filter_language(posts, ["en"]).filter(col("text").isNotNull())


def language_or_undetermined() -> Column:
    """Return ``lang`` for grouping, replacing null with the feed's undetermined code, ``und``."""
    return coalesce("lang", lit("und")).alias("lang")
