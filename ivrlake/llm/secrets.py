"""Credentials in texts, by pattern and by entropy.

Patterns find assignments to names like ``password``, access key ids and long hexadecimal
strings. Beside them, every long unbroken string that mixes letters and digits is
measured: a window slides over it, with a count for each character, and the counts and the
window's Shannon entropy are brought up to date by the character that enters and the one
that leaves. So the work grows with the length of the string. Strings whose window
exceeds the limit of their character class (hexadecimal or any letters) are reported,
unless an allow-list pattern matches them. All of it is built-in Spark functions.

Spans count code points; the end is exclusive. A null text has no spans. Equal texts get
equal spans, and extra columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kind, pattern, group that must have enough characters, and how many; in the order of the kinds.
PATTERNS = (("assign", ASSIGN, 2, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24))
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Codes of the characters in such strings: from + to z.
_FIRST_CODE, _CODES = ord("+"), ord("z") - ord("+") + 1
#: Bits a character from which a window is random: for hexadecimal strings and for all others.
HEX_BITS, ANY_BITS = 3.0, 3.7
#: Well-known strings that look random but are none.
ALLOWED = (r"(?i)example", r"(?i)abcdef", r"0123456789", r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")


def _entropy(text: Column) -> Column:
    """Highest Shannon entropy, in bits, of any `WINDOW` neighbouring characters."""
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c) - _FIRST_CODE)
    late = F.concat(F.array_repeat(F.lit(-1), WINDOW), codes)
    changes = F.slice(F.zip_with(codes, late, lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves"))), F.lit(1), F.length(text))

    def step(state: Column, change: Column) -> Column:
        enters, leaves = change["enters"], change["leaves"]
        gone = F.when(leaves >= 0, F.get(state["counts"], leaves)).otherwise(F.lit(0))
        there = F.get(state["counts"], enters) - (enters == leaves).cast("int")
        total = state["sum"] - weight(gone) + weight(gone - 1) - weight(there) + weight(there + 1)
        size = F.least(state["size"] + 1, F.lit(WINDOW))
        counts = F.transform(state["counts"], lambda n, code: n + (code == enters).cast("int") - (code == leaves).cast("int"))
        return F.struct(
            counts.alias("counts"), size.alias("size"), total.alias("sum"),
            F.when(size == WINDOW, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), _CODES).alias("counts"), F.lit(0).alias("size"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least")
    )
    return F.aggregate(changes, start, step, lambda s: F.log2(F.lit(float(WINDOW))) - s["least"] / WINDOW)


def _is_random(found: Column) -> Column:
    mixed = found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    allowed = found.rlike("|".join(f"(?:{p})" for p in ALLOWED))
    limit = F.when(found.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(ANY_BITS)
    return mixed & ~allowed & (_entropy(found) >= limit)


def _matches(text: Column, pattern: str, rank: int, keep) -> Column:
    """Spans (start, rank, end) of the matches that ``keep`` accepts; most texts have none."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    span = "array<struct<start: int, rank: int, end: int>>"
    empty = F.array().cast(span)
    pairs = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        here = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        wanted = pair["match"].isNotNull() & keep(pair["match"])
        return F.struct(end.alias("at"), F.when(wanted, F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda s: s["spans"])).otherwise(empty)


def _listed(spans: Column, kinds: list[str]) -> Column:
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans found by pattern, and ``random_strings``, those found by entropy.

    Both are arrays of (start, rank, end) in order; `spans_text` writes them out.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    by_pattern = []
    for rank, (_, pattern, group, least) in enumerate(PATTERNS):
        keep = lambda m, p=pattern, g=group, n=least: F.length(F.regexp_extract(m, p, g)) >= n
        by_pattern.append(_matches(whole, pattern, rank, keep))
    return docs.withColumns({
        "secrets": F.array_sort(F.concat(*by_pattern)),
        "random_strings": _matches(whole, CANDIDATE, len(PATTERNS), _is_random),
    })


def number_of(spans: Column, rank: int) -> Column:
    """How many spans are of the kind with that rank."""
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return _listed(spans, [p[0] for p in PATTERNS] + ["entropy"])
