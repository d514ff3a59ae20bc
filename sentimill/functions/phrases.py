"""Phrase cleanup steps as column expressions.

Two cleanup *profiles* turn raw n-gram pieces into counted phrases:

``strict`` (used for positive reviews)
    drop pieces containing any markup substring (``/><``, ``br``, ``<``,
    ``/>``; ``br`` is matched anywhere, so *brand* and *bread* go too), trim,
    delete the leading and the trailing run of characters other than ASCII
    letters, digits and space (accented letters count as such characters),
    trim again, keep pieces that still contain a space.

``light`` (used for negative reviews)
    drop pieces containing ``/><br``, trim, keep pieces that still contain a
    space.  No punctuation is removed, so ``tastes good`` and
    ``tastes good.`` are different phrases.

Every n-gram is first cut at each comma, so a comma is a phrase boundary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup substrings whose presence drops a piece under each profile.
STRICT_MARKUP = ("/><", "br", "<", "/>")
LIGHT_MARKUP = ("/><br",)

# Characters that survive edge stripping under the strict profile.
EDGE_KEEP = "A-Za-z0-9 "


@dataclass(frozen=True)
class CleanupProfile:
    name: str
    markup: tuple[str, ...]
    strip_edges: bool


PROFILES = {
    "strict": CleanupProfile("strict", STRICT_MARKUP, True),
    "light": CleanupProfile("light", LIGHT_MARKUP, False),
}


def get_profile(profile: str | CleanupProfile) -> CleanupProfile:
    """Look a cleanup profile up by name."""
    if isinstance(profile, CleanupProfile):
        return profile
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown cleanup profile {profile!r}; expected one of {sorted(PROFILES)}") from None


def split_at_commas(gram: Column) -> Column:
    """Cut an n-gram into pieces at every comma."""
    return F.split(gram, ",", -1)


def has_markup(piece: Column, markup: tuple[str, ...]) -> Column:
    """True when ``piece`` contains any of the markup substrings."""
    cond = F.lit(False)
    for m in markup:
        cond = cond | piece.contains(m)
    return cond


def trim_phrase(piece: Column) -> Column:
    """Trim spaces at both ends.

    Pieces come from tokens cut at ASCII white space, so the joining space
    is the only white space a piece can hold.
    """
    return F.trim(piece)


def strip_edge_punctuation(piece: Column) -> Column:
    """Delete the leading and the trailing run of characters outside ``[A-Za-z0-9 ]``."""
    lead = F.regexp_replace(piece, f"^[^{EDGE_KEEP}]+", "")
    return F.regexp_replace(lead, f"[^{EDGE_KEEP}]+\\z", "")


def tidy_piece(piece: Column, profile: CleanupProfile) -> Column:
    """The piece trimmed and, if the profile says so, without punctuation at its edges."""
    out = trim_phrase(piece)
    return trim_phrase(strip_edge_punctuation(out)) if profile.strip_edges else out


def clean_grams(grams: Column, profile: str | CleanupProfile) -> Column:
    """Array of kept, cleaned phrases of an array of n-grams, in order."""
    p = get_profile(profile)
    pieces = F.flatten(F.transform(grams, split_at_commas))
    plain = F.filter(pieces, lambda x: ~has_markup(x, p.markup))
    return F.filter(F.transform(plain, lambda x: tidy_piece(x, p)), lambda x: x.contains(" "))


def underscore_phrase(phrase: Column) -> Column:
    """Render a phrase with underscores between words."""
    return F.replace(phrase, F.lit(" "), F.lit("_"))


def word_count(phrase: Column) -> Column:
    """Pieces when split at single spaces, empty pieces included."""
    return F.size(F.split(phrase, " ", -1))
