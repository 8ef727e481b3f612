"""Find secrets in texts: known forms, and strings too random to be words.

Known forms are key assignments, cloud access keys and long hex strings. The rest
is found by entropy: candidates are long runs over one character class (hex, or
base64); a window slides over each, keeping the count of every character and the
sum of c * log2(c), from which the window's Shannon entropy follows. Moving the
window by one character changes two counts. A candidate whose most random window
reaches its class's threshold is reported, unless an allow-list pattern matches.

Positions are code points; an end is exclusive.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = (r"AKIA[A-Z0-9]+", 0, 20)
HEX = (r"[0-9a-f]{24,}", 0, 24)
#: kind: (pattern, group whose length counts, least length); in the order in which kinds are listed.
KNOWN = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
#: character class: (pattern of a candidate, least entropy in bits of its most random window).
CLASSES = {"hexmix": (r"[0-9A-Fa-f]{20,}", 3.0), "base64": (r"[A-Za-z0-9+/_=-]{20,}", 3.8)}
#: Each letter with those that rarely follow it in words: over half of all pairs, but some 2% of the pairs in a text.
RARE_PAIRS = """aehjoqz bdfghkmnpqtvwxz cbgjnqvwxz dghjkmpqvwxyz ehjkuz fbcghjkmnpqvwxyz gbcdfjkpqtvwxyz hbcdfghjkmnpqsvwxyz
    ihijkquwy jabcdfghijklmnopqrstuvwxyz kbcdfghjkmnopqrtuvwxyz lbfghjkmnqrwxz mcdfghjknqrvwxyz nhjqrwxyz ohjqxyz pbfgjkmnqvwxz
    qabcdefghijklmnopqrstvwxyz rbhjqwxz sbgjrvxz tbgjkqvx uhjkoquvwxyz vbcdfghjklmnpqrstuvwxyz wbcdfgjklmpqtuvwxyz
    xbdfghjklmnoqrsuvwxyz yabcdefghijkoqruvwxyz zabcdfghjklmnopqrstuvwxyz"""
_RARE = "|".join(f"{x[0]}(?=[{x[1:]}])" for x in RARE_PAIRS.split())
#: Words, joined or not: no digit, and nowhere four rare pairs close together, as random letters have them.
WORDS = rf"(?i)^(?=[^0-9]*$)(?!.*(?:(?:{_RARE}).{{0,6}}?){{4}})"
#: UUIDs, documentation examples, words, and strings without a letter.
ALLOWED = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"(?i)example|placeholder", WORDS,
           r"^[0-9_=+/-]*$")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,text:string>>"


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Matches with their places: what stands between the matches tells where each begins."""
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        one = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                               F.lit(kind).alias("kind"), x["hit"].alias("text"))).cast(SPAN)
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= least, F.concat(state["found"], one))
                        .otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s["found"])).otherwise(
        F.array().cast(SPAN))


def window_entropy(value: Column, window: int) -> Column:
    """Largest Shannon entropy, in bits, of any ``window`` consecutive characters of an ASCII string.

    The state is small whatever the string's length: the counts of all characters, several packed in one number.
    """
    bits = window.bit_length()
    fit = 63 // bits
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), F.lit(1), F.size(codes))
    table = lambda values: F.array(*[F.lit(x) for x in values])
    terms = table([c * log2(c) if c else 0.0 for c in range(window + 2)])
    shifts, units = table([bits * (c % fit) for c in range(128)]), table([1 << bits * (c % fit) for c in range(128)])
    part = lambda code: F.floor(code / fit).cast("int")
    moves = F.transform(F.arrays_zip(codes.alias("new"), leaving.alias("old")), lambda x: F.struct(
        x["new"].alias("new"), part(x["new"]).alias("to"), F.get(units, x["new"]).alias("add"),
        x["old"].alias("old"), part(x["old"]).alias("off"), F.get(units, x["old"]).alias("less")))
    zero = F.struct(F.array_repeat(F.lit(0).cast("long"), 128 // fit + 1).alias("n"), F.lit(0.0).alias("sum"),
                    F.lit(float(window * window)).alias("low"))

    def step(a: Column, x: Column) -> Column:
        def term(code: Column, place: Column, more: int) -> Column:
            packed = F.call_function("shiftright", F.get(a["n"], place), F.get(shifts, code))
            count = packed.bitwiseAND(F.lit((1 << bits) - 1).cast("long")).cast("int")
            return F.get(terms, count + more) - F.get(terms, count)

        full = x["old"] >= 0
        change = term(x["new"], x["to"], 1) + F.when(full, term(x["old"], x["off"], -1)).otherwise(0.0)
        n = F.transform(a["n"], lambda c, k: F.when(k == x["to"], c + x["add"]).otherwise(c)
                        - F.when(k == x["off"], x["less"]).otherwise(F.lit(0).cast("long")))
        return F.struct(n.alias("n"), (a["sum"] + F.when(x["old"] == x["new"], 0.0).otherwise(change)).alias("sum"),
                        F.when(full, F.least(a["low"], a["sum"])).otherwise(a["low"]).alias("low"))

    return F.aggregate(moves, zero, step, lambda a: F.lit(log2(window)) - F.least(a["low"], a["sum"]) / window)


def find_secrets(docs: DataFrame, text: str = "text", window: int = 20, classes: dict = CLASSES,
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``known`` and ``random``: arrays of (start, rank, end, kind, text), each in order of start.

    ``known`` holds the matches of KNOWN, never suppressed; ``random`` the high-entropy strings
    that no known match and no earlier class overlaps, of kind "entropy". A null or empty text has
    none. Input columns named known or random are replaced.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = F.concat(*[_spans(body, kind, i, *how) for i, (kind, how) in enumerate(KNOWN.items())])
    out = docs.withColumn("known", F.array_sort(known))
    found = F.array().cast(SPAN)
    for pattern, least in classes.values():
        runs = F.filter(_spans(body, "entropy", len(KNOWN), pattern, 0, window),
                        lambda x: ~F.lit(False) if not allowed else ~x["text"].rlike("|".join(f"(?:{a})" for a in allowed)))
        random = F.filter(runs, lambda x: window_entropy(x["text"], window) >= least)
        found = F.concat(found, random)
    apart = lambda x, y: (x["end"] <= y["start"]) | (y["end"] <= x["start"])
    out = out.withColumn("random", found)
    # of overlapping candidates the longest stays
    keep = F.filter("random", lambda x: F.forall("known", lambda y: apart(x, y)) & ~F.exists(
        "random", lambda y: ~apart(x, y) & (y["end"] - y["start"] > x["end"] - x["start"])))
    return out.withColumn("random", F.array_sort(F.array_distinct(keep)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
