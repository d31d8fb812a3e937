"""Language identification with n-gram filters that hold all languages at once.

A Bloom filter usually answers "is this n-gram known?" for one set.  Here every
slot holds a bit mask with one bit per language, so one look-up returns all
languages that contain an n-gram: the masks of its slots, and-ed.  A document's
hits per language are counted over all its n-grams and corrected for the hits
that a filter of that density gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairscore.llm.columns import Texts, keyed_texts, mix, sum_per_document, text_slices
from pairscore.llm.labelled import fold

NGRAM_BYTES = 5
#: Slots per look-up table, and slots that one n-gram sets.
FILTER_SLOTS = 1 << 20
HASHES = 3
#: At most so many documents of each language are learned from.
TRAINING_DOCUMENTS = 1_000
#: An n-gram enters a language's filter when so many of its documents hold it.
MIN_DOCUMENTS = 3
#: ... and when it is at least this frequent there, compared with its most frequent language.
MIN_RATE = 0.25
#: At most so many n-grams of a language, the most frequent ones, enter its filter.
MAX_NGRAMS = 200_000
#: The answer for texts without a letter.
UNDETERMINED = "und"


def ngram_hashes(texts: Texts) -> np.ndarray:
    """A hash per byte position: of the n-gram that starts there, ASCII case folded.

    White space of any length and kind is left as it stands; n-grams that run
    over the end of their document hash to 0, which no filter holds.
    """
    data = texts.data.astype(np.uint64)
    data += ((data >= 65) & (data <= 90)) * np.uint64(32)
    value = np.zeros(len(data), np.uint64)
    n = max(len(data) - NGRAM_BYTES + 1, 0)
    for j in range(NGRAM_BYTES):
        value[:n] = value[:n] * np.uint64(257) + data[j:j + n] + np.uint64(1)
    value = mix(value)
    for back in range(1, NGRAM_BYTES):
        late = texts.offsets[1:] - back
        value[late[late >= 0]] = 0
    return value


def slots(hashes: np.ndarray, j: int) -> np.ndarray:
    return ((hashes >> np.uint64(20 * j)) % np.uint64(FILTER_SLOTS)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks``: for each group of 64 languages, a table of language bit masks.

    ``usual`` is the number of the most frequent language.
    """
    languages: list[str]
    masks: list[np.ndarray]
    usual: int = 0

    def density(self, language: int) -> float:
        """The chance that an unknown n-gram seems to be in a language's filter."""
        table = self.masks[language // 64]
        return float((((table >> np.uint64(language % 64)) & np.uint64(1)).mean()) ** HASHES)

    def hits(self, texts: Texts) -> np.ndarray:
        """Corrected shares of n-grams found, one row per document, one column per language."""
        hashes = ngram_hashes(texts)
        known = hashes != 0
        total = np.maximum(sum_per_document(known, texts.offsets), 1)
        shares = np.zeros((len(texts.offsets) - 1, len(self.languages)))
        where = [slots(hashes, j) for j in range(HASHES)]
        for group, table in enumerate(self.masks):
            found = table[where[0]]
            for j in range(1, HASHES):
                found &= table[where[j]]
            found[~known] = 0
            for i in range(64 * group, min(64 * group + 64, len(self.languages))):
                bit = (found >> np.uint64(i % 64)) & np.uint64(1)
                chance = self.density(i)
                share = sum_per_document(bit, texts.offsets) / total
                shares[:, i] = np.clip((share - chance) / max(1 - chance, 1e-9), 0, 1)
        return shares


def build_filters(ngrams: dict[str, tuple[np.ndarray, np.ndarray]],
                  usual: str | None = None) -> LanguageFilters:
    """Filters from each language's n-gram hashes and the shares of its texts that hold them.

    Texts quote other languages, so an n-gram is left out of a language where it
    is much rarer than in another.
    """
    languages = sorted(ngrams)
    masks = [np.zeros(FILTER_SLOTS, np.uint64) for _ in range(0, len(languages), 64)]
    every = np.unique(np.concatenate([ngrams[x][0] for x in languages])) if languages else []
    highest = np.zeros(len(every))
    for values, rates in ngrams.values():
        at = np.searchsorted(every, values)
        highest[at] = np.maximum(highest[at], rates)
    for i, language in enumerate(languages):
        values, rates = ngrams[language]
        kept = values[rates >= MIN_RATE * highest[np.searchsorted(every, values)]]
        for j in range(HASHES):
            masks[i // 64][slots(kept, j)] |= np.uint64(1 << (i % 64))
    return LanguageFilters(languages, masks, languages.index(usual) if usual else 0)


def per_language(values: dict[str, float]) -> Column:
    """The value that belongs to a row's ``lang``."""
    pairs = [F.lit(x) for language, value in values.items() for x in (language, float(value))]
    return F.element_at(F.create_map(*pairs), F.col("lang"))


def distinct_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, ngram`` for each different n-gram of each text."""
    for part, texts in text_slices(batches):
        hashes = ngram_hashes(texts)
        found = [np.unique(hashes[start:end])
                 for start, end in zip(texts.offsets[:-1], texts.offsets[1:])]
        owner = np.repeat(np.arange(len(found)), [len(values) for values in found])
        yield pa.record_batch({"lang": part.column(0).take(pa.array(owner)),
                               "ngram": pa.array(np.concatenate(found).view(np.int64))})


def train_languages(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageFilters:
    """Learn from at most ``limit`` documents of each non-null ``lang``.

    Those with the smallest hash of ``doc_id`` are taken, so the sample does not
    depend on partitioning.  All languages are counted in one pass and sampled
    in a second.  Their n-grams are counted on the executors; only those found
    in several texts of a language reach the driver, ``MAX_NGRAMS`` of each at
    most.  A language with few texts enters the n-grams of a single text too.
    """
    usable = (documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("lang", "text", F.xxhash64("doc_id").alias("place")))
    totals = {row.lang: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not totals:
        return build_filters({})
    # Hashes are spread evenly: this many smallest ones hold the sample almost surely.
    highest = {language: 2.0 ** 64 * min((2 * limit + 50) / total, 1) - 2.0 ** 63
               for language, total in totals.items()}
    texts = {language: min(total, limit) for language, total in totals.items()}
    least = {language: min(MIN_DOCUMENTS, 1 + n // 10) for language, n in texts.items()}
    by_place = Window.partitionBy("lang").orderBy("place", "text")
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    found = (usable.where(F.col("place").cast("double") <= per_language(highest))
             .withColumn("number", F.row_number().over(by_place)).where(F.col("number") <= limit)
             .select("lang", "text").mapInArrow(distinct_ngrams, "lang string, ngram long")
             .where("ngram != 0").groupBy("lang", "ngram").count()
             .where(F.col("count") >= per_language(least))
             .withColumn("number", F.row_number().over(by_count))
             .where(F.col("number") <= MAX_NGRAMS).select("lang", "ngram", "count").toPandas())
    ngrams = {language: (np.zeros(0, np.uint64), np.zeros(0)) for language in totals}
    for language, rows in found.groupby("lang"):
        ngrams[language] = (rows["ngram"].to_numpy(np.int64).view(np.uint64),
                            rows["count"].to_numpy() / texts[language])
    return build_filters(ngrams, max(sorted(totals), key=totals.get))


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document.

    The language with the most corrected hits is taken, ties by name; the score
    is its part of the hits of all languages.  Texts without a hit, such as those
    shorter than an n-gram, get the most frequent language with score 0.  Texts
    that are missing or hold no letter are ``und`` with score 0, as is every text
    when no language was learned.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            shares = filters.hits(texts)
            if not filters.languages:
                yield pa.record_batch({
                    "doc_id": part.column(0),
                    "lang_pred": pa.array([UNDETERMINED] * part.num_rows),
                    "score": pa.array(np.zeros(part.num_rows))})
                continue
            best = np.where(shares.any(axis=1), shares.argmax(axis=1), filters.usual)
            score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
            lettered = part.column(2).to_numpy(zero_copy_only=False)
            yield pa.record_batch({
                "doc_id": part.column(0),
                "lang_pred": pa.array([filters.languages[i] if known else UNDETERMINED
                                       for i, known in zip(best, lettered)]),
                "score": pa.array(np.where(lettered, score, 0.0))})

    texts = keyed_texts(documents, "doc_id").withColumn("lettered", F.col("text").rlike(r"\p{L}"))
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    Documents whose id falls in part 2 of 4 are held out of learning, so that
    their known languages measure the filters.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    filters = train_languages(documents.where(fold("doc_id", 4) != 2))
    return identify_languages(documents, filters).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
