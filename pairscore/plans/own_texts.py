"""Collocations of a user's own documents instead of a published 2-gram corpus.

The documents are cut into pairs of adjacent tokens, which then go through the
same filters, counts, scores and selection as corpus lines.  Each source of
documents takes the place of a decade: it is counted and scored on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.operators import records
from pairscore.operators.joins import is_small, join_small, sieve
from pairscore.plans.run import DEFAULT_MIN_NPMI, DEFAULT_REL_MIN_NPMI, CollocationRun
from pairscore.sources.stages import materialize, new_run_dir
from pairscore.sources.tables import read_stop_words, read_table, spread

# A run of letters and numbers, or any other character but white space within a line.
# A line end is thus a token of its own and parts the words around it.
TOKEN = r"[\p{L}\p{N}]+|[^ \t\r\p{L}\p{N}]"
LETTERS = r"\A[A-Za-z]+\z"
#: Tokens shown on either side of an occurrence.
CONTEXT = 5
#: Stored bytes of documents whose pairs one task counts; the pairs take over ten times that room.
BYTES_PER_TASK = 16 << 20
#: Spark may overrate the size of documents, so a task's share is cut into so many at most.
MOST_SHARES = 8


def in_small_shares(documents: DataFrame) -> DataFrame:
    """Deal documents out over more tasks where each would count the pairs of far too many.

    Most pairs of a text are rare, so a task that counts them holds nearly all of them
    until it is done.  Documents that are read in small parts already stay where they are.
    """
    try:
        stored = int(str(documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        parts = documents.rdd.getNumPartitions()
    except Exception:
        # Spark Connect cannot tell; the documents are then left as they are.
        return documents
    shares = min(-(-stored // BYTES_PER_TASK), MOST_SHARES * parts)
    # Texts are hashed too, so that documents without an id are not all dealt to one task.
    return documents.repartition(shares, "doc_id", "text") if shares >= 2 * parts else documents


def text_bigrams(documents: DataFrame) -> DataFrame:
    """``source, w1, w2``: every two adjacent words of ASCII letters, one row per occurrence.

    Tokens are paired before words are judged, so a dropped token never joins
    its neighbours.  Missing texts give nothing.
    """
    tokens = documents.where(F.col("text").isNotNull()).select(
        "source", F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0)).alias("tokens"))
    pairs = tokens.select("source", F.inline(F.arrays_zip(
        "tokens", F.slice("tokens", 2, F.size("tokens"))))).toDF("source", "w1", "w2")
    return pairs.where(F.col("w1").rlike(LETTERS) & F.col("w2").rlike(LETTERS))


def marked_source() -> Column:
    """Joins match no NULL, so sources are marked and the missing one is the empty text."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def text_collocations(documents: DataFrame, stop_words: DataFrame,
                      min_npmi: float = DEFAULT_MIN_NPMI,
                      rel_min_npmi: float = DEFAULT_REL_MIN_NPMI,
                      work_dir: str | None = None) -> DataFrame:
    """``source, w1, w2, c12, npmi``: the collocations of each source.

    Documents without a source form a group of their own.
    """
    pairs = records.drop_stop_words(text_bigrams(in_small_shares(documents)),
                                    records.stop_word_set(stop_words))
    run = CollocationRun(pairs.select(marked_source().alias("group"), "w1", "w2",
                                      F.lit(1).cast("bigint").alias("match_count")), "group", work_dir)
    source = F.when(F.col("group") != "", F.expr("substring(group, 2)"))
    return run.selected(min_npmi, rel_min_npmi).select(source.alias("source"), "w1", "w2", "c12", "npmi")


def collocations_of_own_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run over the documents table, each source on its own."""
    documents = spread(read_table(spark, data_dir, "documents"), "doc_id")
    return text_collocations(documents, read_stop_words(spark, data_dir))


def concordance(documents: DataFrame, collocations: DataFrame, context: int = CONTEXT) -> DataFrame:
    """``doc_id, line_no, token_no, w1, w2, before, after``: every place of every collocation.

    ``collocations`` are those of ``text_collocations``.  Lines and tokens are numbered
    from 1; ``before`` and ``after`` hold the nearest tokens of the same line.
    """
    lines = documents.where(F.col("text").isNotNull()).select(
        "doc_id", marked_source().alias("group"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    tokens = lines.select("doc_id", "group", "line", F.regexp_extract_all(
        "text", F.lit(TOKEN), F.lit(0)).alias("tokens")).where(F.size("tokens") > 1)
    places = tokens.select("*", F.posexplode(F.slice("tokens", 2, F.size("tokens"))).alias("at", "w2")).select(
        "*", F.get("tokens", F.col("at")).alias("w1"))
    words = places.where(F.col("w1").rlike(LETTERS) & F.col("w2").rlike(LETTERS))
    keys = ["group", "w1", "w2"]
    wanted = collocations.select(marked_source().alias("group"), "w1", "w2")
    few = is_small(wanted)
    at = F.col("at")
    # The words around a place are long, so they are added once most other places are gone.
    shown = (words if few else sieve(words, wanted, keys)).select(
        "doc_id", "group", (F.col("line") + 1).alias("line_no"), (at + 1).alias("token_no"), "w1", "w2",
        F.array_join(F.slice("tokens", F.greatest(at - context + 1, F.lit(1)), F.least(at, F.lit(context))),
                     " ").alias("before"),
        F.array_join(F.slice("tokens", at + 3, context), " ").alias("after"))
    # Each task hashes its share of the collocations, so the far wider places are not sorted.
    return join_small(shown, wanted if few else wanted.hint("shuffle_hash"), keys, "left_semi",
                      known_small=few).select(
        "doc_id", "line_no", "token_no", "w1", "w2", "before", "after")


def collocation_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the collocations of the documents table stand, with the words around them."""
    found = materialize(collocations_of_own_texts(spark, data_dir),
                        f"{new_run_dir(spark, 'concordance')}/collocations")
    return concordance(spread(read_table(spark, data_dir, "documents"), "doc_id"), found)
