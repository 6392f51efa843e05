"""SentencePiece encoding and decoding, with long documents encoded in parallel.

The best segmentation of a text is a longest path, in which scores add up and the
larger one wins. A chunk of a long text therefore acts as a matrix: from how far the
piece before reaches into it, to how far its last piece reaches into the next
chunk. Matrices combine associatively into the best state at every boundary, and each
chunk is then traced back on its own.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from costcube.llm.text import kept, read_table, whole_text

MODEL_FILE = "piece_bpe_32k.model"
CHUNK = 16_384
#: Longer texts are encoded in chunks.
LONG = 4 * CHUNK
SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_ROWS = 200


class Pieces(NamedTuple):
    processor: sentencepiece.SentencePieceProcessor
    scores: dict[str, tuple[int, float] | None]  #: of every piece, and None for other beginnings of pieces
    unknown: float
    bytes_at: int  #: id of the piece for byte 0
    longest: int
    decoded: list[bytes]


def load_model(path: str | None = None) -> bytes:
    """A model file as one that takes the best path over scores.

    A vocabulary of merges holds ranks instead of log-probabilities; pieces then score
    as their frequency would by Zipf's law, minus the logarithm of the rank.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = proto.ModelProto.FromString(file.read())
    if model.trainer_spec.model_type == proto.TrainerSpec.BPE:
        model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
        for piece in model.pieces:
            if piece.type == proto.ModelProto.SentencePiece.NORMAL:
                piece.score = -math.log(2 - piece.score)
    return model.SerializeToString()


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    kinds, parsed = proto.ModelProto.SentencePiece, proto.ModelProto.FromString(model)
    normal = {p.piece: (i, p.score) for i, p in enumerate(parsed.pieces) if p.type == kinds.NORMAL}
    scores: dict = {piece[:n]: None for piece in normal for n in range(1, len(piece))}
    bytes_at = next(i for i, p in enumerate(parsed.pieces) if p.type == kinds.BYTE)
    decoded = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode() * (p.type == kinds.NORMAL) for p in parsed.pieces]
    return Pieces(
        sentencepiece.SentencePieceProcessor(model_proto=model),
        scores | normal,
        min(s for _, s in normal.values()) - _UNKNOWN_PENALTY,
        bytes_at,
        max(map(len, normal)),
        decoded,
    )


def decode(pieces: Pieces, ids: list[int]) -> str:
    """The text of the pieces, with the blank that stands before every text."""
    return b"".join(map(pieces.decoded.__getitem__, ids)).decode("utf-8", "replace")


def _paths(pieces: Pieces, text: str, size: int, entry: int, stop: bool = False) -> tuple[list[float], list[tuple[int, int] | None], int]:
    """Best score and last step to every place from ``entry``, by pieces that start before ``size``.

    With ``stop``, it ends at the first place that no piece reaches over, from where all
    entries go on alike. Also returns the place where it ended.
    """
    best = [-math.inf] * (max(size, entry) + pieces.longest + 1)
    back: list = [None] * len(best)
    best[entry], reach, get = 0.0, entry, pieces.scores.get
    for at in range(entry, size):
        here = best[at]
        if here == -math.inf:
            continue
        if stop and reach == at >= pieces.longest:
            return best, back, at
        single = False
        for end in range(at + 1, min(at + pieces.longest, len(text)) + 1):
            piece = text[at:end]
            found = get(piece)
            if found is None:
                if piece not in pieces.scores:
                    break
                continue
            single = single or end == at + 1
            if here + found[1] > best[end]:
                best[end], back[end] = here + found[1], (at, found[0])
                reach = max(reach, end)
        if not single and here + pieces.unknown > best[at + 1]:
            best[at + 1], back[at + 1] = here + pieces.unknown, (at, -1)
            reach = max(reach, at + 1)
    return best, back, size


def transfer(pieces: Pieces, text: str, size: int) -> np.ndarray:
    """Best score from each entry to each exit of a chunk of ``size`` characters, which ``text`` exceeds by a piece."""
    states, rest = pieces.longest, {}
    matrix = np.full((states, states), -np.inf)
    for entry in range(states):
        best, _, ended = _paths(pieces, text, size, entry, stop=True)
        start = 0.0
        if ended < size:
            start = best[ended]
            if ended not in rest:
                rest[ended] = _paths(pieces, text, size, ended)[0]
            best = rest[ended]
        matrix[entry] = [start + s for s in best[size : size + states]]
    return matrix


def trace(pieces: Pieces, text: str, size: int, entry: int, exit_: int) -> list[int]:
    """Ids of the best path between two states of a chunk."""
    _, back, _ = _paths(pieces, text, size, entry)
    at, ids = size + exit_, []
    while at > entry:
        before, piece = back[at]
        ids.extend([piece] if piece >= 0 else [pieces.bytes_at + b for b in reversed(text[before:at].encode("utf-8", "replace"))])
        at = before
    return ids[::-1]


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """How far pieces reach over each boundary on the best path: 0 at the start and at the end.

    Products of neighbouring matrices are formed pair by pair up to the whole text;
    going down again, each pair learns the state between its halves.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([(a[:, :, None] + b[None]).max(axis=1) for a, b in zip(last[::2], last[1::2], strict=False)] + last[len(last) // 2 * 2 :])
    states = [0, 0]
    for level in reversed(levels[:-1]):
        wider = []
        for i, (left, right) in enumerate(zip(states, states[1:], strict=False)):
            wider.append(left)
            if 2 * i + 1 < len(level):
                wider.append(int((level[2 * i][left] + level[2 * i + 1][:, right]).argmax()))
        states = [*wider, states[-1]]
    return states


ENCODED = "doc_id long, n_pieces long, pieces array<int>, restored boolean"


def _encode_whole(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                texts = batch.column(1).to_pylist()
                ids = pieces.processor.encode(texts, num_threads=1)
                restored = [decode(pieces, own)[1:] == text for own, text in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(restored)], ["doc_id", "n_pieces", "pieces", "restored"]
                )

    return encode


def _encode_long(texts: DataFrame, model: bytes) -> DataFrame:
    """As the model's own encoder would, in chunks; rows that repeat are encoded once."""
    longest = _pieces(model).longest
    # A stated number keeps adaptive execution from merging the chunks, small but slow to encode, into one task.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    numbered = texts.select("doc_id", F.sha2("text", 256).alias("digest"), marked.alias("text"), F.length(marked).alias("n"))
    copies = numbered.groupBy("doc_id", "digest").agg(F.count("*").cast("int").alias("copies"))
    piece = numbered.dropDuplicates(["doc_id", "digest"]).withColumn("chunk", F.explode(F.expr(f"sequence(0, (n - 1) div {CHUNK})")))
    chunks = kept(
        piece.select(
            "doc_id", "digest", "chunk", F.col("text").substr(F.col("chunk") * CHUNK + 1, F.lit(CHUNK + longest)).alias("text"), F.least(F.lit(CHUNK), F.col("n") - F.col("chunk") * CHUNK).alias("size")
        ).repartition(tasks, "doc_id", "digest", "chunk")
    )

    @F.pandas_udf("array<double>")
    def matrix(text: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([transfer(_pieces(model), t, n).ravel() for t, n in zip(text, size, strict=True)])

    def scan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        states = boundary_states([np.reshape(m, (longest, longest)) for m in group.matrix])
        return pd.DataFrame({"digest": group.digest, "doc_id": group.doc_id, "chunk": group.chunk, "entry": states[:-1], "exit": states[1:]})

    @F.pandas_udf("pieces array<int>, restored boolean")
    def traced(text: pd.Series, size: pd.Series, entry: pd.Series, exit_: pd.Series) -> pd.DataFrame:
        pieces = _pieces(model)
        ids = [trace(pieces, *row) for row in zip(text, size, entry, exit_, strict=True)]
        wanted = [t[a : n + b].replace(SPACE, " ") for t, n, a, b in zip(text, size, entry, exit_, strict=True)]
        return pd.DataFrame({"pieces": ids, "restored": [decode(pieces, own) == text for own, text in zip(ids, wanted, strict=True)]})

    matrices = chunks.select("doc_id", "digest", "chunk", matrix("text", "size").alias("matrix"))
    states = matrices.groupBy("doc_id", "digest").applyInPandas(scan, "digest string, doc_id long, chunk int, entry int, exit int")
    parts = chunks.join(states, ["doc_id", "digest", "chunk"]).select("doc_id", "digest", "chunk", traced("text", "size", "entry", "exit").alias("part"))
    whole = parts.groupBy("doc_id", "digest").agg(F.array_sort(F.collect_list(F.struct("chunk", "part.pieces"))).alias("parts"), F.min("part.restored").alias("restored"))
    flat = whole.join(copies, ["doc_id", "digest"]).select("doc_id", F.flatten("parts.pieces").alias("pieces"), "restored", F.explode(F.sequence(F.lit(1), "copies")))
    return flat.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "restored")


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_pieces, pieces, restored`` for every document.

    ``pieces`` holds the ids, and ``restored`` tells whether they decode to the same text;
    that fails only for texts that hold the blank's own symbol (U+2581). Where two paths
    score the same, a long text may be cut differently from a short one. A null text
    counts as empty and has no pieces; every row has a result. ``model_file`` defaults to the vocabulary in the folder that
    ``TOKENIZER_DIR`` names.
    """
    model = load_model(model_file)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    short = docs.where(F.length("text") <= LONG).mapInArrow(_encode_whole(model), ENCODED)
    return short.union(_encode_long(docs.where(F.length("text") > LONG), model))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents."""
    return encode_documents(read_table(spark, folder, "documents"))
