"""Byte-level BPE encoding and decoding from a file of token ranks.

The rank file is turned into a sentencepiece BPE model: each token becomes a
piece whose characters stand for its bytes, its score is the negative rank, and
text is not normalised. Merging the pair with the best score is then merging
the pair with the lowest rank. Texts are split into pre-tokens by a pattern, and
each pre-token is encoded on its own.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

#: The split pattern that belongs to the rank files of this kind.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: White space as the pattern's `\s` means it. No pre-token reaches from one stretch
#: below into the next, so the ids of a whole stretch can be remembered.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCHES = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A task remembers the ids of stretches with this many characters in all, then starts anew.
REMEMBERED_CHARS = 1_500_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank on each line) in rank order.

    The file is read where the job is started; tasks get the tokens from there.
    """
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line.strip())
    ranks = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def as_chars(data: bytes) -> str:
    """One character for each byte: its value as code point, but 256 for byte 0, which
    sentencepiece does not allow in a piece.
    """
    return data.decode("latin-1").replace("\0", "\u0100")


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model; piece ids are the ranks."""
    model = model_format.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_chars(token), score=-float(rank))
    unknown = model_format.ModelProto.SentencePiece.UNKNOWN
    model.pieces.add(piece="<unk>", score=0.0, type=unknown)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Texts to ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.pieces.unk_id()
        self.whole = dict(zip(self.pieces.id_to_piece(list(range(size))), range(size)))
        self.pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def encode(self, text: str | None) -> bytes:
        stretches = STRETCHES.findall(text or "")
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        if new := list(set(stretches).difference(self.known)):
            self.learn(new)
        return b"".join(map(self.known.__getitem__, stretches))

    def learn(self, stretches: list[str]) -> None:
        """Encode the pre-tokens of all the stretches in one call."""
        parts = [
            [s] if s.isalpha() or s[0] == " " and s[1:].isalpha() else self.pre_tokens(s)
            for s in stretches
        ]
        chars = [as_chars(token.encode()) for part in parts for token in part]
        whole = self.whole.get
        ids = iter(self.pieces.encode([c for c in chars if c not in self.whole], num_threads=1))
        packed = iter([_pack([i]) if (i := whole(c)) is not None else _pack(next(ids)) for c in chars])
        for stretch, part in zip(stretches, parts):
            self.known[stretch] = b"".join(next(packed) for _ in part)
        self.known_chars += sum(map(len, stretches))


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def with_token_ids(
    documents: DataFrame, tokens: list[bytes], text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Adds `ids_col`: the ids of the text, packed as little-endian unsigned 32-bit integers.

    NULL and empty texts give an empty value. All columns and rows are kept; a
    column already named `ids_col` is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(sentencepiece_model(tokens))

    @F.arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model.value)
        for texts in columns:
            yield pa.array([encoder.encode(t.as_py()) for t in texts], pa.binary())

    # Otherwise Spark may encode again for each use of the ids.
    return documents.withColumn(ids_col, encode.asNondeterministic()(documents[text_col]))


def decode(packed: bytes | None, tokens: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def with_decoded_text(
    encoded: DataFrame, tokens: list[bytes], ids_col: str = "token_ids", out_col: str = "decoded"
) -> DataFrame:
    """Adds `out_col`: the bytes that the packed ids of `ids_col` stand for; NULL gives no bytes."""
    known = encoded.sparkSession.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decode_all(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in columns:
            yield pa.array([decode(i.as_py(), known.value) for i in ids], pa.binary())

    return encoded.withColumn(out_col, decode_all(encoded[ids_col]))


def with_round_trip(
    documents: DataFrame, tokens: list[bytes], text_col: str = "text", ids_col: str = "token_ids",
    out_col: str = "decoded",
) -> DataFrame:
    """`with_token_ids` and `with_decoded_text` together, in one Python worker for each task."""
    shared = documents.sparkSession.sparkContext.broadcast((sentencepiece_model(tokens), tokens))

    @F.arrow_udf("ids binary, decoded binary")
    def encode_and_decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known = shared.value
        encoder = Encoder(model)
        for texts in columns:
            ids = [encoder.encode(t.as_py()) for t in texts]
            arrays = [pa.array(ids, pa.binary()), pa.array([decode(i, known) for i in ids], pa.binary())]
            yield pa.StructArray.from_arrays(arrays, ["ids", "decoded"])

    both = encode_and_decode.asNondeterministic()(documents[text_col])
    taken = {ids_col, out_col}
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in taken]
    return documents.select(*kept, both.alias("_both")).select(
        *kept, F.col("_both.ids").alias(ids_col), F.col("_both.decoded").alias(out_col)
    )
