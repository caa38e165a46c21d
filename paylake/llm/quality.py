"""Quality rules: a threshold table compiled into one projection.

``THRESHOLDS`` is the policy. Each row names a measure, the range it must lie in,
and what the measure is divided by. ``verdict`` turns the table into one expression, so
changing the policy means changing rows, not code, and every rule is evaluated in the
same pass over the text.

Defined cases: a NULL text counts as empty. A text without words has every ratio 0 and
fails on length. Columns of the input that share a name with a measure are not touched:
measures are computed into one struct column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.text import SPACES, full_text, let, once, words

SYMBOLS = "[#*$%&|<>]"
BULLETS = ("-", "*", "•")

# Frequent function words of English, German, French and Spanish. Only lower-case words are
# counted, so text set in capitals has none.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "with", "for", "was",
    "der", "die", "und", "den", "das", "mit", "ist", "zu", "von", "für",
    "de", "la", "le", "les", "des", "et", "que", "pour", "dans", "est",
    "el", "los", "las", "y", "en", "por", "para", "con", "del", "una",
)

# In a text of fewer lines, one repeated heading or closing line is a large share of the lines. Repeats
# count against it only if they hold more than this share of the characters.
FEW_LINES, DUP_CHARS = 10, 0.2


@dataclass(frozen=True)
class Threshold:
    """``low <= measure / per <= high``; a missing bound is open, ``per`` of None means no division."""

    rule: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


# The base rules: texts too short to judge, and texts made of repeated word windows.
BASE_THRESHOLDS = (
    Threshold("length", "n_words", low=50),
    Threshold("repeated windows", "n_repeat_words", per="n_words", high=0.5),
)
THRESHOLDS = (
    Threshold("word length", "word_chars", per="n_words", low=2, high=12),
    Threshold("symbols", "n_symbols", per="n_words", high=0.2),
    Threshold("stop words", "n_stop_words", per="n_words", low=0.02),
    Threshold("repeated lines", "n_telling_dup_lines", per="n_lines", high=0.3),
    Threshold("bullet lines", "n_bullet_lines", per="n_lines", high=0.9),
)


def _sorted_windows(tokens: Column, place_mask: Column, size: int) -> Column:
    """One long for each window of ``size`` words, in order of the windows' hashes.

    The lowest bits of the hash are replaced by the window's position (as many bits as the text's
    word count needs), so equal windows become neighbours that still know where they stand.
    """
    last = F.greatest(F.size(tokens) - size, F.lit(0)).cast("bigint")
    return F.sort_array(F.transform(
        F.sequence(F.lit(0).cast("bigint"), last),
        lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(tokens, (i + k).cast("int")) for k in range(size)]), 1)
        .bitwiseOR(place_mask) - place_mask + i))


def _repeated_window_words(found: Column, place_mask: Column, size: int) -> Column:
    """How many words lie in a window that occurs at least twice: the union of the repeated windows."""
    pairs = F.zip_with(found, F.slice(found, 2, F.size(found)), lambda a, b: F.when(
        a.bitwiseXOR(b) <= place_mask,
        F.array(a.bitwiseAND(place_mask), b.bitwiseAND(place_mask))))
    width, zero = F.lit(size).cast("bigint"), F.lit(0).cast("bigint")

    def covered(positions: Column) -> Column:
        gaps = F.zip_with(positions, F.slice(positions, 2, F.size(positions)),
                          lambda a, b: F.least(width, F.coalesce(b - a, width)))
        return F.aggregate(gaps, zero, lambda total, gap: total + gap)

    return let(F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs)))), covered)


def measures(docs: DataFrame, text: str = "text", into: str = "measures", window: int = 3) -> DataFrame:
    """Add one struct column with every count the thresholds refer to.

    Words, lines and sorted windows are columns of their own for a moment, so that each is made once.
    """
    tokens, lines, mask, found = (F.col(f"__{name}") for name in ("words", "lines", "mask", "windows"))
    body = full_text(F.col(text))
    # All ones below the first power of two above the word count.
    place_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(tokens).cast("bigint")))) - 1
    n_dup_lines = F.size(lines) - F.size(F.array_distinct(lines))
    line_chars = F.length(F.array_join(lines, ""))
    dup_chars = line_chars - F.length(F.array_join(F.array_distinct(lines), ""))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)),
        "n_lines": F.size(lines),
        "n_dup_lines": n_dup_lines,
        "n_telling_dup_lines": F.when((F.size(lines) >= FEW_LINES) | (dup_chars > line_chars * DUP_CHARS), n_dup_lines).otherwise(0),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: F.ltrim(line).substr(1, 1).isin(*BULLETS))),
        "n_stop_words": F.size(F.filter(tokens, lambda word: word.isin(*STOP_WORDS))),
        "n_repeat_words": F.when(F.size(tokens) > window, _repeated_window_words(found, mask, window)).otherwise(0),
    }
    return (docs.withColumns({
        "__words": words(body),
        "__lines": F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")})
        .withColumn("__mask", place_mask)
        .withColumn("__windows", _sorted_windows(tokens, mask, window))
        .withColumn(into, once(F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])))
        .drop("__words", "__lines", "__mask", "__windows"))


def failed_rules(thresholds: tuple[Threshold, ...], counts: Column) -> Column:
    """The names of the rules that the counts break, as one array expression."""
    checks = []
    for t in thresholds:
        # Compared without dividing, so that a text without words or lines needs no special case.
        value, unit = counts[t.measure], counts[t.per] if t.per else F.lit(1)
        broken = F.lit(False)
        if t.low is not None:
            broken = broken | (value < unit * t.low)
        if t.high is not None:
            broken = broken | (value > unit * t.high)
        checks.append(F.when(broken, F.lit(t.rule)))
    return F.array_compact(F.array(*checks))


def apply_rules(docs: DataFrame, text: str = "text", thresholds: tuple[Threshold, ...] = THRESHOLDS,
                base: tuple[Threshold, ...] = BASE_THRESHOLDS) -> DataFrame:
    """Every input row with ``measures``, ``base_failures`` and ``failures`` (names of broken rules)."""
    return (measures(docs, text)
            .withColumn("base_failures", failed_rules(base, F.col("measures")))
            .withColumn("failures", failed_rules(thresholds, F.col("measures"))))


def accepted() -> Column:
    """True for rows of ``apply_rules`` that break no rule."""
    return (F.size("base_failures") == 0) & (F.size("failures") == 0)


def keep_accepted(docs: DataFrame, text: str = "text") -> DataFrame:
    """The input rows that break no rule, with their own columns only."""
    judged = apply_rules(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")))
    return judged.where(accepted()).select("row.*")
