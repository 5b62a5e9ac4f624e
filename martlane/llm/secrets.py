"""Secrets in texts, by fixed patterns and character Markov models.

Fixed patterns find assigned passwords and keys, access key ids and long
hexadecimal strings. Two first-order Markov models of characters, one of random
strings and one of ordinary identifiers, then judge every other long string: it
counts as a secret when the log-likelihood ratio of the two models is high.
Both models know strings of every usual alphabet and style from the start, so
what a corpus happens to hold does not decide which secrets are found.
"""

from __future__ import annotations

from collections import Counter
from math import log
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.llm.staging import staged

# Kind, pattern, the group that holds the secret, and its least length.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
# Least log-likelihood ratio, in all and per character, of a random string.
TOTAL_EVIDENCE = 12.0
MEAN_EVIDENCE = 0.5
# Random strings are written in these: hexadecimal, base32, letters of one case
# with digits, base62, and base64 in both forms.
ALPHABETS = (
    digits + "abcdef", digits + "ABCDEF", ascii_lowercase + "234567", ascii_uppercase + "234567",
    ascii_lowercase + digits, ascii_uppercase + digits, ascii_letters + digits,
    ascii_letters + digits + "+/", ascii_letters + digits + "-_",
)
# Identifiers, paths and constants are made of words like these and of numbers.
WORDS = """
access account action active address admin agent alert application archive array attribute author backup
balance batch binary block branch browser buffer build button cache calendar callback category channel
character check class client cluster code collection column command comment common component config connection
console constant container content context control cookie count country create currency current customer data
database date default delete description design destination detail device dictionary directory display
document domain download driver dynamic editor element email employee enable endpoint engine error event
example exception execute export extension external factory feature field file filter folder format framework
function gateway generator global group handler header height history home identifier image import index
information initialize input instance interface internal invoice item java job keyboard label language layout
length level library license limit link list listener local location logger login machine manager memory menu
message method metric mobile model module monitor multiple name network node notification number object
operation option order organization output package page parameter parent parser partition path pattern payment
permission platform plugin policy position previous private process product profile project property protocol
provider public query queue random record reference region register release remote report repository request
require resource response result return role route rule runtime sample schedule schema screen script search
section security select sequence server service session setting shared simple size source specification stack
standard start state static status storage stream string structure style subscription summary support switch
system table target task template test text theme thread time title token total transaction transfer transport
type unique update upload user utility validation value variable vector version video view warehouse warning
width window worker workflow write zone
""".split()
NUMBERS = 2100
# Share of each model that is spread evenly over all characters. It bounds what
# one unusual pair of characters can say.
EVEN_SHARE = 0.05
_PRINTABLE = 95
_CODES = 128


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Matches of ``pattern`` from left to right: the ``gap`` of code points since
    the match before, the match's own ``length`` and the ``value`` in ``group``."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(matches, F.length).alias("length"), values.alias("value"))
    parts = F.filter(parts, lambda p: p["length"].isNotNull())  # the piece after the last match
    # Most texts have no match, and one search tells.
    return F.when(F.size(matches) > 0, parts).otherwise(F.array().cast("array<struct<gap:int,length:int,value:string>>"))


def _spans(found: DataFrame) -> DataFrame:
    """One row per span of ``found``: the patterns' own, and the other long strings
    that touch none of them.

    Running sums and extremes over a text's matches give positions and overlaps, so
    the work grows with the number of matches, however many one text has.
    """
    least = F.get(F.array(*(F.lit(p[3]) for p in PATTERNS), F.lit(0)), F.col("rank"))
    in_kind = Window.partitionBy("row", "rank").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    placed = (found.select("row", F.posexplode("matches").alias("rank", "of_kind"))
              .select("row", "rank", F.posexplode("of_kind").alias("number", "match")).select("*", "match.*")
              .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_kind))
              .where(F.length("value") >= least)
              .select("row", "rank", (F.col("end") - F.col("length")).alias("start"), "end", "value"))
    fixed = F.col("rank") < len(PATTERNS)
    text = Window.partitionBy("row")
    until_here = text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    from_here = text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    touched = (F.coalesce(F.col("last_end") > F.col("start"), F.lit(False))
               | F.coalesce(F.col("next_start") < F.col("end"), F.lit(False)))
    return (placed.withColumn("last_end", F.max(F.when(fixed, F.col("end"))).over(until_here))
            .withColumn("next_start", F.min(F.when(fixed, F.col("start"))).over(from_here))
            .where(fixed | ~touched).select("row", "rank", "start", "end", "value"))


def _transitions(samples: DataFrame) -> DataFrame:
    """Counts of neighbouring characters in random and in ordinary strings."""
    codes = F.transform(F.split("value", ""), F.ascii)
    pairs = F.zip_with(F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes") - 1),
                       lambda a, b: a * _CODES + b)
    return (samples.where((F.length("value") > 1) & ~F.col("value").rlike(r"[^\x00-\x7F]"))
            .select("random", codes.alias("codes")).select("random", F.explode(pairs).alias("pair"))
            .groupBy("pair").agg(F.count_if(F.col("random")).alias("random"),
                                 F.count_if(~F.col("random")).alias("ordinary")))


def _random_pairs() -> Counter:
    """How often characters follow each other in random strings, each alphabet
    counting as one."""
    pairs = Counter()
    for alphabet in ALPHABETS:
        for a in alphabet:
            for b in alphabet:
                pairs[ord(a) * _CODES + ord(b)] += 1 / len(alphabet) ** 2
    return pairs


def _ordinary_pairs() -> Counter:
    """How often characters follow each other in identifiers: words and numbers
    in every case, joined by a sign or a capital, and lines of one character."""
    pairs = Counter()
    for word in (*WORDS, *map(str, range(NUMBERS))):
        for styled in {word, word.upper(), word.capitalize()}:
            for sign in "_-/":
                joined = sign + styled + sign
                pairs.update(ord(a) * _CODES + ord(b) for a, b in zip(joined, joined[1:], strict=False))
            if styled[-1].islower():
                pairs.update(ord(styled[-1]) * _CODES + ord(capital) for capital in ascii_uppercase)
    for code in map(ord, ascii_letters + digits + "+/_=-"):
        pairs[code * _CODES + code] += 1 + sum(pairs[code * _CODES + other] for other in range(_CODES)) // 10
    return pairs


def _log_shares(pairs: Counter) -> list[float]:
    """Log-probability of each pair's second character after its first."""
    totals = Counter()
    for pair, count in pairs.items():
        totals[pair // _CODES] += count
    even = 1 / _PRINTABLE
    return [log((1 - EVEN_SHARE) * (pairs[pair] / totals[pair // _CODES] if totals[pair // _CODES] else even)
                + EVEN_SHARE * even) for pair in range(_CODES * _CODES)]


def fit_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, first code times 128 plus
    second. The corpus's ``samples`` (``value``, ``random``) add to what the
    models know: random ones count as one more alphabet, ordinary ones only
    where they do not look random already, as they may hold unknown secrets.
    At most 16,384 counts reach the driver."""
    random, ordinary = _random_pairs(), _ordinary_pairs()
    known = [a - b for a, b in zip(_log_shares(random), _log_shares(ordinary), strict=True)]
    rows = _transitions(samples.where(F.col("random") | ~_looks_random(F.col("value"), known))).collect()
    hits = sum(r.random for r in rows)
    for r in rows:
        random[r.pair] += r.random / max(1, hits)
        ordinary[r.pair] += r.ordinary
    return [a - b for a, b in zip(_log_shares(random), _log_shares(ordinary), strict=True)]


def _evidence(value: Column, ratio: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratio)), ",").cast("array<double>")
    codes = F.transform(F.split(value, ""), F.ascii)
    state = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(codes, state, lambda s, c: F.struct(c.alias("last"), (s["sum"] + F.when(
        s["last"] >= 0, F.get(table, s["last"] * _CODES + c)).otherwise(0.0)).alias("sum")), lambda s: s["sum"])


def _looks_random(value: Column, ratio: list[float]) -> Column:
    evidence = _evidence(value, ratio)
    return (evidence >= TOTAL_EVIDENCE) & (evidence >= MEAN_EVIDENCE * F.length(value))


def _joined(chosen: Column) -> Column:
    """The chosen spans of a group, by start and then kind, as text."""
    kinds = F.array(*(F.lit(kind) for kind, *_ in PATTERNS), F.lit("random"))
    label = F.concat_ws(":", F.get(kinds, F.col("rank")), F.col("start").cast("string"), F.col("end").cast("string"))
    spans = F.collect_list(F.when(chosen, F.struct("start", "rank", label.alias("label"))))
    return F.array_join(F.array_sort(spans)["label"], ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in every row of ``docs`` (``doc_id``, ``text``).

    Spans read ``kind:start:end`` in code points, end exclusive, ordered by
    start. Columns: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``;
    ``base_spans`` of the fixed patterns; ``spans``, which adds those of kind
    ``random``. The models also learn from the corpus's own strings: those that
    the patterns find are labelled random, all other long ones ordinary. Null
    and empty texts have no spans. Repeated rows are searched alike, an empty
    table gives no rows, and further columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = [(pattern, group) for _, pattern, group, _ in PATTERNS] + [(CANDIDATE, 0)]
    found = staged(docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"),
                               F.array(*(_matches(text, *p) for p in patterns)).alias("matches")), "secrets")
    spans = staged(_spans(found), "secret-spans")
    fixed = F.col("rank") < len(PATTERNS)
    ratio = fit_ratio(spans.select("value", fixed.alias("random")))
    counts = {f"n_{kind}": F.count_if(F.col("rank") == rank) for rank, (kind, *_) in enumerate(PATTERNS)}
    by_text = spans.where(fixed | _looks_random(F.col("value"), ratio)).groupBy("row").agg(
        *(count.alias(name) for name, count in counts.items()),
        _joined(fixed).alias("base_spans"), _joined(F.lit(True)).alias("spans"))
    return (found.select("doc_id", "row").join(by_text, "row", "left")
            .select("doc_id", *counts, "base_spans", "spans")
            .fillna(0, list(counts)).fillna("", ["base_spans", "spans"]))
