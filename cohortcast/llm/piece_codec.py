"""SentencePiece ids of whole texts, each with the bytes of the text it stands for.

A text is normalised first: the model's compiled character map replaces the
longest prefix it knows at each place, and white space becomes the pieces'
own mark. Along the way it is recorded which byte of the text each
normalised byte came from. Pieces are found in the normalised text; the record
leads them back to the text as it was given.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from cohortcast.llm.words import text_slices

# The pieces' mark for white space.
SPACE = "▁"
# Ids turned back into text at once.
IDS_AT_ONCE = 500_000


class CharacterMap:
    """The compiled character map of a model: what the longest known prefix turns into.

    The map is a double-array trie over UTF-8 bytes, with a number for each
    key that tells where its replacement starts in a run of texts that end in NUL.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self._texts = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[str, int] | None:
        """Replacement and length of the longest key that `text` has at `at`."""
        units, found = self._units, None
        node = _children(units[0])
        for place in range(at, len(text)):
            unit = units[node ^ text[place]]
            # The label of a branch; the top bit marks a value.
            if unit & 0x800000FF != text[place]:
                break
            node ^= text[place] ^ _children(unit)
            if unit & 0x100:
                found = units[node] & 0x7FFFFFFF, place + 1 - at
        if found is None:
            return None
        start, length = found
        return self._texts[start:self._texts.index(0, start)].decode(), length


def _children(unit: int) -> int:
    """How far a node's branches are from it."""
    return (unit >> 10) << ((unit & 0x200) >> 6)


class Normalizer:
    """Normalises texts by a model's rules and keeps track of where each byte came from."""

    def __init__(self, model: ModelProto) -> None:
        rules = model.normalizer_spec
        self._map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self._squeeze = rules.remove_extra_whitespaces
        self._mark_start = rules.add_dummy_prefix and not model.trainer_spec.treat_whitespace_as_suffix
        self._mark_end = rules.add_dummy_prefix and model.trainer_spec.treat_whitespace_as_suffix

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the byte offset in `text`."""
        changed, origin = self._mapped(text) if self._map or self._squeeze else (text, None)
        data = np.frombuffer(changed.encode(), np.uint8)
        if origin is None:
            origin = np.arange(len(data) + 1)
        if not len(data):
            return "", origin[:1]
        # A space becomes a mark of three bytes.
        widths = np.where(data == 32, len(SPACE.encode()), 1)
        starts = [origin[:1]] * 3 if self._mark_start else []
        ends = [origin[-1:]] * 3 if self._mark_end else []
        marked = SPACE * self._mark_start + changed.replace(" ", SPACE) + SPACE * self._mark_end
        return marked, np.concatenate([*starts, np.repeat(origin[:-1], widths), *ends, origin[-1:]])

    def _mapped(self, text: str) -> tuple[str, np.ndarray]:
        data = text.encode()
        parts: list[str] = []
        origins: list[int] = []
        at, after_space = 0, self._squeeze
        while at < len(data):
            replaced = self._map.longest(data, at) if self._map else None
            if replaced is None:
                first = data[at]
                length = 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                replaced = data[at:at + length].decode(), length
            part, length = replaced
            if after_space:
                part = part.lstrip(" ")
            if part:
                parts.append(part)
                origins += [at] * len(part.encode())
                after_space = self._squeeze and part.endswith(" ")
            at += length
        changed = "".join(parts)
        if self._squeeze:
            kept = changed.rstrip(" ")
            cut = len(changed) - len(kept)
            at = origins[-cut] if cut else at
            changed, origins = kept, origins[:len(origins) - cut]
        return changed, np.array([*origins, at])


class PieceCodec:
    """Encodes and decodes with the SentencePiece model file at `path`."""

    def __init__(self, path: str) -> None:
        self.library = SentencePieceProcessor(model_file=path)
        model = ModelProto.FromString(self.library.serialized_model_proto())
        kinds = ModelProto.SentencePiece
        if any(piece.type == kinds.USER_DEFINED for piece in model.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self._normalize = Normalizer(model)
        self._widths = np.array([1 if piece.type == kinds.BYTE else len(piece.piece.encode()) for piece in model.pieces])
        # This one gets texts that are normalised already.
        rules = model.normalizer_spec
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self._plain = SentencePieceProcessor(model_proto=model.SerializeToString())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of `text`, and the byte offsets in it where their pieces start and end."""
        marked, origin = self._normalize(text)
        ids = self._plain.encode(marked, return_type="numpy")
        widths = self._widths[ids]
        if self._plain.unk_id() in ids:
            # An unknown piece is as long as what it stands for.
            widths = np.array([len(piece.surface.encode()) for piece in self._plain.encode(marked, return_type="proto").pieces])
        ends = np.cumsum(widths)
        return ids, origin[ends - widths], origin[ends]


@lru_cache(maxsize=1)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).astype(np.int32))


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Replace the column `text` by the ids of its pieces and their places.

    model: path of a SentencePiece model, readable on every executor. The ids
    are those of the library's encode(text), without begin and end ids.
    `starts` and `ends` are byte offsets in the UTF-8 text: a space belongs to
    the piece behind it, and a piece that was put in before the text is empty.
    A null or empty text has no ids. All other columns and rows, repeated ones
    too, stay as they are; names `ids`, `starts` and `ends` must be free.
    """
    kept = [name for name in docs.columns if name != text]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for first, _, offsets in text_slices(batch.column(len(kept))):
                part = batch.slice(first, len(offsets) - 1)
                encoded = [codec.encode(each or "") for each in part.column(len(kept)).to_pylist()]
                yield pa.record_batch([*part.columns[:-1], *map(_lists, zip(*encoded, strict=True))],
                                      names=[*kept, "ids", "starts", "ends"])

    schema = docs.select(*kept).schema
    for field in ("ids", "starts", "ends"):
        schema = schema.add(field, ArrayType(IntegerType()))
    return docs.select(*kept, text).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Replace the column `ids` by the text that the library's decode(ids) gives; no or null ids give an empty one."""
    kept = [name for name in encoded.columns if name != "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _codec(model).library
        for batch in batches:
            lengths = np.cumsum([len(each) if each.is_valid else 0 for each in batch.column(len(kept))])
            first = 0
            while first < batch.num_rows:
                before = lengths[first - 1] if first else 0
                last = max(int(np.searchsorted(lengths, before + IDS_AT_ONCE, "right")), first + 1)
                part = batch.slice(first, last - first)
                texts = library.decode([ids or [] for ids in part.column(len(kept)).to_pylist()])
                yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], names=[*kept, text])
                first = last

    return encoded.select(*kept, "ids").mapInArrow(decode, encoded.select(*kept).schema.add(text, "string"))


def piece_report_of(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of each document in `folder`, and of the text they give back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), model)
    # The last piece ends where the text does.
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                             F.coalesce(F.array_max("ends"), F.lit(0)).alias("n_bytes"), "ids")
    return decode_pieces(digests, model).select("doc_id", "n_tokens", "ids_sha256",
                                                F.sha2("text", 256).alias("decoded_sha256"), "n_bytes")
