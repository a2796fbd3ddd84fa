"""Language identification by fusing evidence from the text and its surroundings.

Each language has a likelihood for the text's letter trigrams.  To it are added
what the markup declares, the suffix of the address, and a prior for the host,
which is smoothed towards the prior of its suffix and that towards the whole
corpus.  How far each source can be trusted is counted over all documents.  A
background hypothesis with evenly spread trigrams stands for every language that
is not known.  Where it wins, a declared language that has too little text to be
learnt is believed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riderisk.llm.batches import add_columns
from riderisk.session import table_path

BUCKETS = 1 << 16
SAMPLE_PER_LANGUAGE = 1500  # different texts, about, that a language's trigrams are learnt from
EXCERPT = 3000  # characters of each
LEAST_TEXT = 2 * EXCERPT  # characters a language is learnt from; one odd text can't found a language
LEAST_SHARE = 0.001  # of the documents, which is enough in a corpus too small for that much text
TEXTS_AT_ONCE = 200  # whose trigrams are counted together
LANGUAGES_AT_ONCE = 16  # whose trigram tables are read together
PIECE_BYTES = 1 << 18  # of text scored at once; each character takes a row of the trigram table
TEXT_WEIGHT = 60.0  # trigrams of one text that count as independent
PRIOR_WEIGHT = 20.0  # documents that a parent's prior is worth
LEAST_CONFIDENCE = 0.5
UNKNOWN = -4.6  # log prior of a language that is not known


@dataclass(frozen=True)
class TextModel:
    """Languages, and log probabilities of trigram buckets against an even spread."""

    languages: tuple[str, ...]
    table: np.ndarray


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams around a letter, and the number in each text."""
    joined = " " + "  ".join(text.lower() for text in texts) + " "
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, 32).astype(np.uint64)
    mixed = points[:-2] * np.uint64(0x9E3779B97F4A7C15) + points[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + points[2:] * np.uint64(0x165667B19E3779F9)
    inside = np.flatnonzero(letter[1:-1])
    sizes = np.fromiter((len(text.lower()) + 2 for text in texts), np.int64, len(texts))
    return (mixed[inside] >> np.uint64(48)).astype(np.int64), np.diff(np.searchsorted(inside, np.cumsum(sizes) - 1), prepend=0)


_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def learn_text_model(docs: DataFrame, text: str, declared: str) -> TextModel:
    """Learn trigram frequencies from texts that declare their language.

    A bounded sample is used: ``EXCERPT`` characters from the middle of each text,
    and of these about ``SAMPLE_PER_LANGUAGE`` different ones, chosen by their hash.
    Copies count once, so a much repeated text weighs no more than others.  A language needs
    ``LEAST_TEXT`` characters of its own, however rare it is in the corpus.
    """
    middle = F.greatest((F.length(docs[text]) - EXCERPT) / 2, F.lit(0)).cast("int") + 1
    rows = (docs.select(docs[declared].alias("language"), F.substring(docs[text], middle, F.lit(EXCERPT)).alias("text"))
            .where(F.col("language").isNotNull() & (F.length("text") > 0)).withColumn("hash", F.xxhash64("text")))
    sizes = rows.groupBy("language").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("size"),
                                         F.approx_count_distinct("hash").alias("different")).checkpoint()
    total = sizes.agg(F.sum("n")).first()[0] or 0
    different = {r["language"]: r["different"] for r in
                 sizes.where((F.col("size") >= LEAST_TEXT) | (F.col("n") >= LEAST_SHARE * total)).collect()}
    languages = tuple(sorted(different))
    if not languages:
        return TextModel((), np.zeros((BUCKETS, 0), np.float32))
    # Arrow tables reach Spark without a Python task; its workers would be of another kind than those that read the texts, and stay.
    shares = docs.sparkSession.createDataFrame(pa.table({"language": list(different), "share": [SAMPLE_PER_LANGUAGE / n for n in different.values()]}))
    place = F.shiftrightunsigned("hash", 11) * 2.0 ** -53  # evenly spread from 0 to 1
    sample = rows.join(F.broadcast(shares), "language").where(place < F.col("share")).dropDuplicates(["language", "hash"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        texts, found = group["text"].tolist(), np.zeros(BUCKETS, np.int64)
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            found += np.bincount(trigrams(texts[start:start + TEXTS_AT_ONCE])[0], minlength=BUCKETS)
        return pd.DataFrame({"language": [group["language"].iloc[0]], "counts": [found.astype("<i4").tobytes()]})

    found = {r["language"]: np.frombuffer(r["counts"], "<i4") for r in
             sample.select("language", "text").groupBy("language").applyInPandas(count, "language string, counts binary").collect()}
    table = np.empty((BUCKETS, len(languages)), np.float32)
    for i, language in enumerate(languages):
        counts = found[language] + 0.05
        table[:, i] = np.log(counts / counts.sum() * BUCKETS)
    return TextModel(languages, table)


def add_text_evidence(docs: DataFrame, text: str, model: TextModel) -> DataFrame:
    """Append ``text_evidence``: a log likelihood ratio to the background for each language.

    It is NULL for texts without letters, empty and NULL ones among them.
    """
    def prepare():
        tables = [np.ascontiguousarray(model.table[:, i:i + LANGUAGES_AT_ONCE]) for i in range(0, len(model.languages), LANGUAGES_AT_ONCE)]

        def work(texts: list[str]) -> list[pa.Array]:
            buckets, sizes = trigrams(texts)
            ends = np.cumsum(sizes)
            rows: list[list[float] | None] = [None] * len(texts)
            some = np.flatnonzero(sizes)
            if len(some) and model.languages:
                sums = np.concatenate([np.add.reduceat(table[buckets], (ends - sizes)[some], axis=0, dtype=np.float64) for table in tables], axis=1)
                sums *= np.minimum(1, TEXT_WEIGHT / sizes[some])[:, None]
                for i, row in zip(some.tolist(), sums.tolist()):
                    rows[i] = row
            return [pa.array(rows, pa.list_(pa.float64()))]

        return work

    return add_columns(docs, text, [T.StructField("text_evidence", T.ArrayType(T.DoubleType()))], prepare, PIECE_BYTES)


def _smoothed(counts: DataFrame, keys: list[str], parent: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Language shares for each key, drawn towards the parent's as if by ``PRIOR_WEIGHT`` documents."""
    own = (counts.groupBy(*keys, "best").agg(F.sum("n").alias("n")).groupBy(*keys)
           .agg(F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias("own"), F.sum("n").alias("total")))
    above = parent.withColumnRenamed("shares", "above")
    both = own.join(above, parent_keys) if parent_keys else own.crossJoin(above)
    share = lambda x, i: (F.coalesce(F.try_element_at("own", i), F.lit(0)) + PRIOR_WEIGHT * x) / (F.col("total") + PRIOR_WEIGHT)
    return both.select(*keys, F.transform("above", share).alias("shares"))


def identify(docs: DataFrame, text: str = "text", declared: str | None = "lang", host: str | None = None,
             suffix: str | None = None) -> DataFrame:
    """Append ``language``, ``confidence`` (0 to 1) and ``accepted``.

    ``declared``, ``host`` and ``suffix`` name columns with the language that the
    markup declares, the host and the suffix of its address; each may be missing
    as a column or NULL in a row, which then counts as no evidence.  A document is
    accepted if its text has letters and a known language is likelier than
    ``LEAST_CONFIDENCE``.  Where the background is, the declared language is taken
    if it has too little text to be learnt.  Without letters, and otherwise, the
    language is NULL.  Repeated rows are judged alike.  Input columns with the
    names of new ones are replaced.
    """
    new = ("language", "confidence", "accepted")
    none = F.lit(None).cast("string")
    named = docs.select(*[docs[c] for c in docs.columns if c.lower() not in new],
                        *[(docs[c].cast("string") if c else none).alias(f"__{k}")
                          for k, c in (("declared", declared), ("host", host), ("suffix", suffix))])
    model = learn_text_model(named, text, "__declared")
    n = len(model.languages)
    if not n:
        return named.drop("__declared", "__host", "__suffix").withColumns(
            {"language": none, "confidence": F.lit(0.0), "accepted": F.lit(False)})
    scored = add_text_evidence(named, text, model)
    # What the text alone says, counted over all documents by what surrounds them.
    best = (F.array_position(F.col("text_evidence"), F.array_max("text_evidence")) - 1).cast("int")
    counts = (scored.where(F.array_max("text_evidence") > 0).groupBy("__declared", "__host", "__suffix", best.alias("best"))
              .agg(F.count("*").alias("n"))).checkpoint()
    shares = np.ones(n)
    for row in counts.groupBy("best").agg(F.sum("n").alias("n")).collect():
        shares[row["best"]] += row["n"]
    shares = F.array(*map(F.lit, (shares / shares.sum()).tolist()))
    by_suffix = _smoothed(counts.fillna("", ["__suffix"]), ["__suffix"], docs.sparkSession.range(1).select(shares.alias("shares")), [])
    by_host = _smoothed(counts.fillna("", ["__suffix", "__host"]), ["__suffix", "__host"], by_suffix, ["__suffix"])
    # The chance of a declaration given the language: its count by language over the language's.
    learnt = F.col("__declared").isin(*model.languages)
    number = {language: i for i, language in enumerate(model.languages)}
    matrix = np.full((n, n), 0.5)
    for row in counts.where(learnt).groupBy("__declared", "best").agg(F.sum("n").alias("n")).collect():
        matrix[number[row["__declared"]], row["best"]] += row["n"]
    matrix = np.log(matrix / matrix.sum(axis=0))
    declares = docs.sparkSession.createDataFrame(pa.table({"__declared": list(model.languages), "__declares": matrix.tolist()}))
    fused = (scored.withColumn("__suffix", F.coalesce("__suffix", F.lit(""))).withColumn("__host", F.coalesce("__host", F.lit("")))
             .join(F.broadcast(declares), "__declared", "left").join(by_host, ["__suffix", "__host"], "left"))
    declared_by = F.coalesce("__declares", F.array_repeat(F.lit(0.0), n))
    logs = F.transform(F.arrays_zip(F.col("text_evidence").alias("t"), declared_by.alias("d"), F.coalesce("shares", shares).alias("p")),
                       lambda x: x["t"] + x["d"] + F.log(x["p"]))
    fused = fused.withColumn("__logs", logs).withColumn("__most", F.greatest(F.array_max("__logs"), F.lit(UNKNOWN)))
    total = F.aggregate("__logs", F.exp(F.lit(UNKNOWN) - F.col("__most")), lambda a, x: a + F.exp(x - F.col("__most")))
    chosen = F.array(*map(F.lit, model.languages))[F.array_position("__logs", F.array_max("__logs")).cast("int") - 1]
    # A declared language with too little text to be learnt is one that the background stands for.
    unknown = F.exp(F.lit(UNKNOWN) - F.col("__most")) / total
    rare = F.col("__logs").isNotNull() & (F.trim("__declared") != "") & ~learnt & (unknown > LEAST_CONFIDENCE)
    confidence = F.when(rare, unknown).otherwise(F.coalesce(F.exp(F.array_max("__logs") - F.col("__most")) / total, F.lit(0.0)))
    kept = [c for c in named.columns if not c.startswith("__")]
    return (fused.withColumn("confidence", confidence).withColumn("accepted", F.col("confidence") > LEAST_CONFIDENCE)
            .withColumn("language", F.when(rare, F.col("__declared")).when(F.col("accepted"), chosen)).select(*kept, *new))


def page_evidence(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Append ``markup_language``, ``host``, ``suffix`` and ``page_text`` to web pages."""
    host = F.lower(F.try_parse_url(F.col(url), F.lit("HOST")))
    body = F.regexp_replace(F.col(html), r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract(F.col(html), r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1))
    return pages.withColumns({"markup_language": F.when(declared != "", declared), "host": host,
                              "suffix": F.substring_index(host, ".", -1), "page_text": body})


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text, declared language and source."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang", "source")
    return identify(docs, "text", "lang", host="source").select("doc_id", "language", "confidence", "accepted")
