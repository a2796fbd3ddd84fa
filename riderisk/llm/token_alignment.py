"""Align the tokens of two tokenizers by the bytes they cover.

Tokenizer A is a byte-level BPE, B a piece BPE that puts a blank before each text
and falls back to bytes; so both cover a blank and the text.  Wherever an A and a
B token end at the same byte, they are linked, and all tokens since the last
such place form a group.

Texts are cut at blanks after other characters, where neither tokenizer has a
token that goes across.  Each different stretch of a batch is tokenized and
aligned once, with Arrow's own operations: its token lists are flattened beside
their parents' numbers, running sums of token lengths give the ends, a hash join
on stretch and end finds the links.  Texts then take what their stretches have.
Links are counted per batch and added up by Spark over the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riderisk.llm.batches import pieces
from riderisk.llm.byte_bpe import WordCache, split_words
from riderisk.llm.token_store import word_ids
from riderisk.session import new_run_dir, table_path

PIECE_BYTES = 2 << 20  # of text aligned at a time
MOST_SENT = 1_000_000  # different links sent to every task; with more, the links are joined by shuffling
CACHED_WORDS = 200_000

# From a blank to the next that follows a character other than white space.
_STRETCH = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Vocabulary:
    """Token ids of stretches, and the length and the decimal text of every id."""

    def __init__(self, encode, tokens: list[bytes]):
        self.ids = WordCache(encode, CACHED_WORDS)
        self.length = pa.array([len(token) for token in tokens], pa.int32())
        self.name = pa.array(map(str, range(len(tokens))), pa.string())

    def tokens(self, stretches: list[bytes]) -> pa.ListArray:
        ids, ends = self.ids.ids(pa.array(stretches, pa.binary()), np.ones(len(stretches), np.int64))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids.astype(np.int32)))


@lru_cache(maxsize=1)
def byte_vocabulary(tokenizer_file: str) -> Vocabulary:
    merger = word_ids(tokenizer_file).encode
    cache, ranks = WordCache(merger, CACHED_WORDS), merger.ranks
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token

    def encode(stretches: list[bytes]) -> list[bytes]:
        if not stretches:
            return []
        ids, ends = cache.ids(*split_words([stretch.decode() for stretch in stretches]))
        packed = ids.astype(np.uint32).tobytes()
        return [packed[4 * a:4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    return Vocabulary(encode, tokens)


@lru_cache(maxsize=1)
def piece_vocabulary(model_file: str) -> Vocabulary:
    """Stretches whose pieces don't give their bytes back have no tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    tokens, blank = [], model.piece_to_id("▁")
    for piece in map(model.id_to_piece, range(model.get_piece_size())):
        byte = _BYTE_PIECE.fullmatch(piece)
        tokens.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def encode(stretches: list[bytes]) -> list[bytes]:
        # The library puts no blank before an empty text, so a blank alone is looked up.
        found = [ids or [blank] for ids in model.encode([stretch[1:].decode() for stretch in stretches], num_threads=1)]
        return [np.array(ids, np.uint32).tobytes() if b"".join(map(tokens.__getitem__, ids)) == stretch else b""
                for stretch, ids in zip(stretches, found)]

    return Vocabulary(encode, tokens)


def _ends(tokens: pa.ListArray, vocabulary: Vocabulary, side: str) -> pa.Table:
    """Every token with its place, and its stretch and the byte where it ends in one key."""
    ids, parent = tokens.flatten(), pc.list_parent_indices(tokens)
    total = pc.cumulative_sum(vocabulary.length.take(ids).cast(pa.int64())).to_numpy()
    starts = tokens.offsets.to_numpy()[:-1]
    before = np.concatenate([[0], total])[starts]
    key = pc.add(pc.shift_left(parent.cast(pa.int64()), 32), pa.array(total - before[parent.to_numpy()]))
    return pa.table({"end": key, f"{side}_place": np.arange(len(ids)), side: ids})


def _joined(names: pa.Array, places: np.ndarray, separator: str) -> pa.Array:
    """Join the strings from each place to the next."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), names), separator)


def align(stretches: list[bytes], a: Vocabulary, b: Vocabulary) -> tuple[np.ndarray, pa.ListArray, pa.Array]:
    """Per stretch: numbers of A and B tokens, links (A id times 2**32 plus B id), and its groups as text.

    Stretches without B tokens have no links.
    """
    a_tokens, b_tokens = a.tokens(stretches), b.tokens(stretches)
    sizes = np.stack([np.diff(t.offsets.to_numpy()) for t in (a_tokens, b_tokens)])
    a_ends, b_ends = _ends(a_tokens, a, "a"), _ends(b_tokens, b, "b")
    links = a_ends.join(b_ends, "end", join_type="inner", use_threads=False).sort_by("a_place").combine_chunks()
    number = np.concatenate([[0], np.cumsum(np.bincount(pc.shift_right(links["end"], 32).to_numpy(), minlength=len(stretches)))])
    pairs = pc.add(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64())).combine_chunks()
    # A group goes from behind the last link to this one.  Stretches without B tokens are left out on the A side.
    a_kept = np.repeat(sizes[1] > 0, sizes[0])
    a_after = np.cumsum(a_kept)[links["a_place"].to_numpy()]
    groups = pc.binary_join_element_wise(
        _joined(a.name.take(a_ends["a"].filter(pa.array(a_kept)).combine_chunks()), np.concatenate([[0], a_after]), ","),
        _joined(b.name.take(b_tokens.flatten()), np.concatenate([[0], links["b_place"].to_numpy() + 1]), ","), "|")
    return sizes, pa.ListArray.from_arrays(pa.array(number.astype(np.int32)), pairs), _joined(groups, number, ";")


def _aligned(docs: DataFrame, text: str, byte_file: str, piece_file: str) -> DataFrame:
    """Append token, group and link numbers, the digest of the groups and the links themselves."""
    new = T._parse_datatype_string("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, __links array<long>")
    names = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_vocabulary(byte_file), piece_vocabulary(piece_file)
        for batch in batches:
            for piece in pieces(batch, text, PIECE_BYTES):
                cut = [_STRETCH.findall(f" {own}") if own else [] for own in piece.column(text).to_pylist()]
                every = pa.array([stretch.encode() for own in cut for stretch in own], pa.binary()).dictionary_encode()
                sizes, links, groups = align(every.dictionary.to_pylist(), a, b)
                at, number = every.indices, np.fromiter(map(len, cut), np.int64, len(cut))
                # A text with a stretch whose bytes don't come back has no tokens at all.
                bad = np.add.reduceat(np.append(sizes[1][at] == 0, False), np.cumsum(number) - number) > 0
                whole = ~bad & (number > 0)
                at, number = at.filter(pa.array(np.repeat(whole, number))), np.where(whole, number, 0)
                borders = np.concatenate([[0], np.cumsum(number)])
                own_links = links.take(at)
                link_borders = own_links.offsets.to_numpy()[borders] if len(at) else borders
                tokens = [np.concatenate([[0], np.cumsum(s[at])])[borders] for s in sizes]
                joined = _joined(groups.take(at), borders, ";").to_pylist()
                n_links = np.diff(link_borders)
                columns = [pa.array(np.diff(tokens[0])), pa.array(np.diff(tokens[1])), pa.array(n_links.astype(np.int64)), pa.array(n_links.astype(np.int64)),
                           pa.array([hashlib.sha256(own.encode()).hexdigest() if own else "" for own in joined]),
                           pa.ListArray.from_arrays(pa.array(link_borders.astype(np.int32)), own_links.flatten())]
                yield pa.RecordBatch.from_arrays([*[piece.column(n) for n in names], *columns], [*names, *new.names])

    return docs.mapInArrow(run, T.StructType([docs.schema[n] for n in names] + new.fields))


def _counted(aligned: DataFrame) -> DataFrame:
    """How often each pair is linked, ``n``, and whether no other has more for the same B token, ``best``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.table({"pair": batch.column(0).flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counts.rename_columns(["pair", "n"]).to_batches()

    counts = (aligned.select("__links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    return counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text", most_sent: int = MOST_SENT) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizations of every text; return the texts and the links of the corpus.

    The texts come back without the text column, with ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links as frequent as any of their B
    token), ``count_sum`` (the sum of the links' frequencies) and
    ``groups_sha256``, the digest of the groups written like ``a1,a2|b1;a3|b2``.
    NULL and empty texts, and those that B's pieces don't give back, have zeros
    and an empty digest.  Repeated rows count each time; input columns with the
    new names are replaced.

    The links are ``a_id``, ``b_id``, ``n`` and ``best``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token_alignment")
    new = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), *new)]
    numbered = docs.select(*kept, F.monotonically_increasing_id().alias("__row"), docs[text].cast("string").alias("__text"))
    _aligned(numbered, "__text", byte_file, piece_file).write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    _counted(aligned).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    sent = F.broadcast(links) if links.count() <= most_sent else links
    sums = (aligned.select("__row", F.explode("__links").alias("pair")).join(sent, "pair")
            .groupBy("__row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")))
    texts = aligned.drop("__links").join(sums, "__row", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")})
    pair = F.col("pair")
    return texts.select(*kept, *new), links.select(F.shiftright(pair, 32).cast("int").alias("a_id"),
                                                   pair.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b_id"), "n", "best")


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two public vocabularies, in the folder that TOKENIZER_DIR names, over all documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
