"""Find secrets in texts: by their written form, and by how random they look.

Three patterns find assignments of passwords and tokens, access keys and long
hexadecimal numbers.  Further secrets are found by two character Markov models,
one of random strings and one of ordinary identifiers: a long word is a secret
when the first explains its character sequence much better than the second.
Everything runs on DataFrame functions; the models are tables of logarithms.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
#: Kinds in the order in which they are listed: pattern, group that holds the secret, and
#: its least length.
KINDS = {
    "assign": (ASSIGNMENT, 1, 12),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 18),
    "hex": (r"([0-9a-f]{16,})", 1, 16),
}
#: The kind of the spans that the character models find.
RANDOM = "random"
CANDIDATE = r"([A-Za-z0-9+/_-]{16,})"

#: Character classes of the models: each small letter, large letters by halves, digits, others.
SYMBOLS = 32
#: At most so many strings of each label are learned from.
TRAINING_STRINGS = 20_000
#: Mean log-likelihood ratio per character pair above which a word is a secret.
MIN_RATIO = 0.5

SPAN = "struct<start:int,kind_no:int,kind:string,end:int>"
#: Spans of a text are handled in blocks, so that long lists are copied once per block.
BLOCK = 256


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def blocks(items: Column) -> Column:
    """A list as a list of blocks; the last may be empty."""
    return bind(items, lambda whole: F.transform(
        F.sequence(F.lit(0), (F.size(whole) / BLOCK).cast("int")),
        lambda i: F.slice(whole, i * BLOCK + 1, BLOCK)))


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``first``, and after it the result of ``step(result before, item)`` for every item."""
    def extend(done: Column, block: Column) -> Column:
        new = F.aggregate(block, F.slice(done, -1, 1), lambda part, item: F.concat(
            part, F.array(step(F.element_at(part, -1), item))))
        return F.concat(done, F.slice(new, 2, BLOCK))

    return F.aggregate(blocks(items), F.array(first), extend)


def find_spans(text: Column, kind: str, pattern: str, group: int,
               wanted: Callable[[Column], Column]) -> Column:
    """Places of the pattern's leftmost matches whose group is ``wanted``.

    Splitting at the matches gives the texts between them, so the lengths of
    both lead from one match to the next.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    inner = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.transform(whole, F.length).alias("length"), inner.alias("inner"),
                         F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    number = [*KINDS, RANDOM].index(kind)

    def step(before: Column, item: Column) -> Column:
        start = before["end"] + item["gap"]
        return F.struct(start.alias("start"), F.lit(number).alias("kind_no"),
                        F.when(wanted(item["inner"]), F.lit(kind)).alias("kind"),
                        (start + item["length"]).alias("end"))

    first = F.struct(F.lit(0), F.lit(number), F.lit(None), F.lit(0)).cast(SPAN)
    matches = F.filter(steps, lambda item: item["inner"].isNotNull())
    found = F.filter(running(matches, first, step), lambda span: span["kind"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def has_length(least: int) -> Callable[[Column], Column]:
    return lambda string: F.length(string) >= least


def symbol(character: Column) -> Column:
    """The class of a character, from 0 to ``SYMBOLS`` - 1."""
    code = F.ascii(character)
    return (F.when(code.between(97, 122), code - 97)
            .when(code.between(65, 77), 26).when(code.between(78, 90), 27)
            .when(code.between(48, 57), 28).when(character == "/", 29)
            .when(character.isin("_", "-"), 30).otherwise(31))


def symbol_pairs(string: Column) -> Column:
    """Numbers of the adjacent pairs of character classes of a string.

    Strings without small letters are read as if in small letters, so that
    ordinary words in capitals stay ordinary.
    """
    folded = F.when(string.rlike("[a-z]"), string).otherwise(F.lower(string))
    return bind(F.transform(F.split(folded, ""), symbol), lambda classes: F.transform(
        F.sequence(F.lit(1), F.length(string) - 1),
        lambda i: F.element_at(classes, i) * SYMBOLS + F.element_at(classes, i + 1)))


def train_ratios(samples: DataFrame, limit: int = TRAINING_STRINGS) -> list[float]:
    """Log-likelihood ratios of all class pairs, random over ordinary.

    ``samples`` has ``string`` and ``random`` (true or false).  Of each label the
    ``limit`` strings with the smallest hash are used.  Strings shorter than two
    characters and missing labels are left out; unseen pairs count half a time.
    """
    usable = samples.where((F.length("string") > 1) & F.col("random").isNotNull()).distinct()
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for label, pairs in counts.items():
        chosen = (usable.where(F.col("random") == label)
                  .orderBy(F.xxhash64("string"), "string").limit(limit))
        for row in (chosen.select(F.explode(symbol_pairs(F.col("string"))).alias("pair"))
                    .groupBy("pair").count().collect()):
            pairs[row.pair] = row["count"]

    def logarithms(pairs: dict[int, int]) -> list[float]:
        sums = [sum(pairs.get(a * SYMBOLS + b, 0) + 0.5 for b in range(SYMBOLS))
                for a in range(SYMBOLS)]
        return [math.log((pairs.get(n, 0) + 0.5) / sums[n // SYMBOLS]) for n in range(SYMBOLS ** 2)]

    return [a - b for a, b in zip(logarithms(counts[True]), logarithms(counts[False]))]


def looks_random(string: Column, ratios: list[float]) -> Column:
    """Whether the mean ratio over a string's character pairs is high enough."""
    # One literal, as a thousand of them would take seconds to plan.
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    total = F.aggregate(symbol_pairs(string), F.lit(0.0),
                        lambda sum_, pair: sum_ + F.element_at(table, pair + 1))
    return total > MIN_RATIO * (F.length(string) - 1)


def labelled_strings(documents: DataFrame, text: str = "text") -> DataFrame:
    """Training samples from texts: found secrets are random, long words of letters are not."""
    found = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
             for pattern, group, _ in KINDS.values()]
    least = F.array(*[F.lit(length) for _, _, length in KINDS.values()])
    secrets = F.flatten(F.transform(F.array(*found), lambda strings, i: F.filter(
        strings, lambda x: F.length(x) >= F.element_at(least, i + 1))))
    words = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9+/_=-])([A-Za-z_-]{12,})(?![0-9+/=])"),
                                 F.lit(1))
    both = F.concat(
        F.transform(secrets, lambda x: F.struct(x.alias("string"), F.lit(True).alias("random"))),
        F.transform(words, lambda x: F.struct(x.alias("string"), F.lit(False).alias("random"))))
    return documents.select(F.explode(both).alias("sample")).select("sample.*")


def scan_secrets(documents: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``spans``: places of all secrets, by start and then kind.

    ``start`` and ``end`` count code points, the end is exclusive.  A word that
    looks random is added unless one span of a pattern covers all of it: a
    pattern may find only a part, such as the digits before a key.  Missing
    and empty texts have no spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    patterns = [find_spans(whole, kind, pattern, group, has_length(least))
                for kind, (pattern, group, least) in KINDS.items()]
    words = find_spans(whole, RANDOM, CANDIDATE, 1, lambda word: looks_random(word, ratios))
    based = documents.withColumn("base_spans", F.array_sort(F.concat(*patterns)))

    def covered_until(before: Column, span: Column) -> Column:
        return F.when(span["kind"] == RANDOM, before).otherwise(F.greatest(before, span["end"]))

    def without_covered(spans: Column) -> Column:
        reach = F.slice(running(spans, F.lit(0), covered_until), 2, F.size(spans))
        kept = F.filter(F.arrays_zip(spans.alias("span"), reach.alias("reach")), lambda both: (
            (both["span"]["kind"] != RANDOM) | (both["span"]["end"] > both["reach"])))
        return F.transform(kept, lambda both: both["span"])

    # At equal starts a pattern's span comes first, so all that can cover a word precede it.
    return based.withColumn("spans", bind(F.array_sort(F.concat("base_spans", words)),
                                          without_covered))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(scanned: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace every span by ``mask``; overlapping spans become one."""
    whole = F.col(text)

    def mask_all(ends: Column) -> Column:
        # The text before each span that begins after all earlier ones, and the mask.
        gaps = F.filter(F.arrays_zip(F.transform("spans", lambda span: span["start"]).alias("end"),
                                     ends.alias("start")),
                        lambda gap: gap["end"] >= gap["start"])
        masked = F.transform(blocks(gaps), mask_block)
        return F.concat(F.array_join(masked, ""), F.substring(
            whole, F.element_at(ends, -1) + 1, F.length(whole)))

    def mask_block(block: Column) -> Column:
        first = F.get(block, 0)["start"]
        part = F.substring(whole, first + 1, F.get(block, F.size(block) - 1)["end"] - first)
        return bind(part, lambda part: F.array_join(F.transform(block, lambda gap: F.concat(
            F.substring(part, gap["start"] - first + 1, gap["end"] - gap["start"]),
            F.lit(mask))), ""))

    ends = running(F.col("spans"), F.lit(0), lambda before, span: F.greatest(before, span["end"]))
    return scanned.withColumn(text, F.when(F.size("spans") > 0, bind(ends, mask_all))
                              .otherwise(whole))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scanned = scan_secrets(documents, train_ratios(labelled_strings(documents)))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    return scanned.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
