"""Finds secrets in texts: by their form, and by tests of how random a token looks.

Three kinds are known by form: assigned passwords and keys, access key ids, and
long runs of hexadecimal digits. Other tokens are judged by three tests against
the alphabet that their characters suggest (hexadecimal, base 32 or base 64):

* chi-squared: how evenly the token uses the alphabet;
* runs: how often it changes between capitals, small letters, digits and signs;
* serial correlation: whether neighbouring characters follow each other.

Each test asks how well an ordinary token, such as a name, path or number, could
look as random as this one. A short token easily does, so its evidence is weak.
The false-discovery control (Benjamini and Hochberg's) therefore works within
bands of length, each over all tokens of the table.

Everything is built from Spark's own functions. A null text counts as empty, and
a text without findings has none. Rows are searched one by one, so repeated rows
and ids repeat; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.llm.texts import read_table

# Kinds known by form, in order: the pattern, and the fewest characters of its group. The last
# two are whole runs of their characters, so their patterns can ask for the length themselves.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = {"assign": (ASSIGNED, 12), "access": (r"(AKIA[A-Z0-9]{14,})", 18), "hex": (r"([0-9a-f]{16,})", 16)}

# Tokens that are tested for randomness.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
CLASSES = "A" * 26 + "a" * 26 + "0" * 10 + "+" * 5

# How an ordinary token departs from a random one, at least: chi-squared for each character,
# by size of alphabet; the share of neighbours of different classes, at most; their correlation.
UNEVEN = {16: 0.6, 32: 1.0, 64: 1.5}
CHANGES = 0.4
FOLLOWS = 0.5

# Share of ordinary tokens among those reported, at most.
FALSE_SHARE = 0.01
# Evidence is kept in hundredths of a power of ten, up to this one.
MOST_EVIDENCE = 30


def _with(value: Column, function: Callable[[Column], Column]) -> Column:
    """A function of a value that is worked out once, however often the function names it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _places(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``match`` of a pattern's matches, counted in code points.

    The text between the matches gives their places.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(found: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0)) + pair["between"]
        new = F.struct(start.alias("start"), (start + F.length(pair["match"])).alias("end"), pair["match"].alias("match"))
        return F.concat(found, F.array(new))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches, lambda b, m: F.struct(b.alias("between"), m.alias("match")))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return F.when(text.rlike(pattern), F.aggregate(pairs, none, add)).otherwise(none)


def _normal_tail(z: Column) -> Column:
    """The share of a standard normal distribution beyond ``z``, to seven digits (Abramowitz and Stegun, 26.2.17)."""
    size = F.abs(z)
    t = 1 / (1 + 0.2316419 * size)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-size * size / 2) * 0.3989422804014327 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _changes(token: Column) -> Column:
    """How often neighbouring characters belong to different classes."""
    classes = F.translate(token, SIGNS, CLASSES)
    return F.length(F.regexp_replace(classes, r"(.)\1+", "$1")) - 1


def _correlation(token: Column) -> Column:
    """Correlation of each character's place in the alphabet with the next one's; 1 where all are equal."""
    start = F.struct(*[F.lit(0.0).alias(name) for name in ("first", "last", "sum", "squares", "products")])

    def add(sums: Column, character: Column) -> Column:
        def with_place(x: Column) -> Column:
            return F.struct(
                F.when(sums["first"] == 0, x).otherwise(sums["first"]).alias("first"),
                x.alias("last"),
                (sums["sum"] + x).alias("sum"),
                (sums["squares"] + x * x).alias("squares"),
                (sums["products"] + sums["last"] * x).alias("products"),
            )

        return _with(F.instr(F.lit(SIGNS), character).cast("double"), with_place)

    def ratio(s: Column) -> Column:
        n, mean = F.length(token), s["sum"] / F.length(token)
        spread = s["squares"] - n * mean * mean
        together = s["products"] - mean * (2 * s["sum"] - s["first"] - s["last"]) + (n - 1) * mean * mean
        return F.when(spread > 1e-6, together / spread).otherwise(1.0)

    return _with(F.aggregate(F.split(token, ""), start, add), ratio)


def evidence(token: Column) -> Column:
    """How unlikely an ordinary token looks as random as this one: minus its logarithm to base ten, in hundredths."""
    n = F.length(token)
    alphabet = F.when(token.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 16).when(token.rlike("^[A-Z2-7=]+$"), 32).otherwise(64)
    counts = F.transform(F.array_distinct(F.split(token, "")), lambda c: F.length(token) - F.length(F.replace(token, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x.cast("long") * x)
    measures = {"n": n, "k": alphabet, "squares": squares, "changes": _changes(token), "follows": _correlation(token)}

    def judge(m: Column) -> Column:
        n, k = m["n"], m["k"]
        shift = n * F.when(k == 16, UNEVEN[16]).when(k == 32, UNEVEN[32]).otherwise(UNEVEN[64])
        even = (k - 1 + shift - (k * m["squares"] / n - n)) / F.sqrt(2 * (k - 1) + 4 * shift)
        changing = (m["changes"] - (n - 1) * CHANGES) / F.sqrt(n * CHANGES * (1 - CHANGES))
        free = (FOLLOWS - F.abs(m["follows"])) * F.sqrt(n)
        # Hexadecimal digits and base 32 have few classes, so their changes say little.
        return F.when(k == 64, (even + changing + free) / 3**0.5).otherwise((even + free) / 2**0.5)

    tail = _with(_with(F.struct(*[v.alias(name) for name, v in measures.items()]), judge), _normal_tail)
    return F.floor(-100 * F.log10(F.greatest(tail, F.lit(10.0**-MOST_EVIDENCE)))).cast("int")


def length_band(length: Column) -> Column:
    """Bands of length, two to each doubling."""
    return F.floor(2 * F.log2(length)).cast("int")


def least_evidence(tokens: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Per band of length, the evidence from which tokens are reported; bands without any are left out.

    The steps of evidence and the bands are few, whatever the number of tokens.
    """
    counts = tokens.groupBy("band", "evidence").count()
    strongest = Window.partitionBy("band").orderBy(F.desc("evidence"))
    ranked = counts.withColumns({"found": F.sum("count").over(strongest), "all": F.sum("count").over(Window.partitionBy("band"))})
    passing = ranked.where(F.pow(F.lit(10.0), -F.col("evidence") / 100) <= false_share * F.col("found") / F.col("all"))
    return dict(passing.groupBy("band").agg(F.min("evidence")).collect())


def _found_by_form(text: Column, kind: str, order: int) -> Column:
    """The findings of one known kind; matches that are too short are dropped."""
    pattern, least = FORMS[kind]
    enough = F.filter(_places(text, pattern), lambda m: F.length(F.regexp_extract(m["match"], pattern, 1)) >= least)
    return F.transform(
        enough, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``secrets``: the ``start``, ``end`` and ``kind`` of all findings of each text, in order.

    Kinds come in the order of ``FORMS``, then ``random``, which is left out
    where it overlaps a finding known by its form.
    """
    content = F.coalesce(documents[text], F.lit(""))
    source = documents.select(documents[key], content.alias("__text"))
    forms = [_found_by_form(F.col("__text"), kind, order) for order, kind in enumerate(FORMS)]
    tested = F.transform(
        _places(F.col("__text"), TOKEN),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), length_band(F.length(m["match"])).alias("band"), evidence(m["match"]).alias("evidence")),
    )
    found = stored(source.select(key, F.array_sort(F.concat(*forms)).alias("forms"), tested.alias("tokens")), "secrets")

    least = least_evidence(found.select(F.explode("tokens").alias("t")).select("t.band", "t.evidence"))
    enough = F.create_map(*[F.lit(v).cast("int") for pair in least.items() for v in pair]) if least else F.lit(None).cast("map<int,int>")
    passing = F.filter("tokens", lambda t: t["evidence"] >= F.element_at(enough, t["band"]))
    alone = F.filter(passing, lambda t: ~F.exists("forms", lambda f: (f["start"] < t["end"]) & (t["start"] < f["end"])))
    more = F.transform(alone, lambda t: F.struct(t["start"].alias("start"), F.lit(len(FORMS)).alias("order"), t["end"].alias("end"), F.lit("random").alias("kind")))
    return found.select(key, F.array_sort(F.concat("forms", more)).alias("secrets"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the number of secrets of each known form, a digest of these, and where all secrets stand."""
    found = find_secrets(read_table(spark, base, "documents", "doc_id", "text"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    known = F.filter("secrets", lambda s: s["order"] < len(FORMS))

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, FORMS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
