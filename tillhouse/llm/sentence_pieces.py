"""Encoding and decoding with a SentencePiece BPE model.

The ``sentencepiece`` library only reads the model file; ``backtracking`` does the encoding. The
model must have byte fallback and leave its input unnormalised, as most models for LLMs do.
"""

from __future__ import annotations

import codecs
import os
from functools import cached_property, lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tillhouse.llm.backtracking import BacktrackingEncoder, BoundedCache
from tillhouse.llm.corpus import Corpus, flatten, list_array, chunked_udf, to_utf8_bytes

_SPACE_MARK = "▁"
# Detects unsupported models: any normalisation changes it, and a unigram model splits it differently.
_PROBE_TEXT = "  ﬁne  Unbelievably\ttokenised é\n\U0001f9ff interoperabilities 12345 "

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


def default_model() -> str:
    """Return the path of the 32,000-piece model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    decode: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, adding ``ids`` (without BOS or EOS tokens) and ``n_tokens``.

    With ``decode``, the same pass also adds the output of ``decode_pieces``. Null and empty texts
    have no token ids. Rows are encoded independently, regardless of their id. Executors need no
    copy of ``model_file``. A model that this encoder cannot reproduce raises ``ValueError``.
    """
    corpus = Corpus(docs, id_col, text_col)
    model = _read_model(model_file)

    def encode(chunk: pa.RecordBatch) -> dict:
        ids = _codec(model).encode(to_utf8_bytes(chunk["text"]))
        decoded = {"decoded": _codec(model).decode(ids)} if decode else {}
        return {"ids": ids, "n_tokens": ids.value_lengths(), **decoded}

    schema = "ids array<int>, n_tokens long" + (", decoded string" if decode else "")
    return corpus.annotated(corpus.rows, chunked_udf(encode, schema, "text"))


def decode_pieces(
    docs: DataFrame, model_file: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into ``decoded``. Null and empty lists give an empty string.

    As in ``sentencepiece``, control ids are skipped, each invalid UTF-8 byte becomes U+FFFD, and a
    literal U+2581 round-trips to a space. Null and out-of-vocabulary ids map to the unknown token.
    """
    corpus = Corpus(docs)
    model = _read_model(model_file)
    ids_df = corpus.hidden.withColumn("ids", corpus.column(ids_col).cast("array<int>"))
    decoded = chunked_udf(
        lambda chunk: {"decoded": _codec(model).decode(chunk["ids"])},
        "decoded string",
        "ids",
    )
    return corpus.annotated(ids_df, decoded)


def _read_model(model_file: str | None) -> bytes:
    model = Path(model_file or default_model()).read_bytes()
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(
        _PROBE_TEXT
    )
    if _codec(model).encode([_PROBE_TEXT.encode()]).to_pylist() != [expected]:
        raise ValueError(
            "the model must be of the BPE type and must not normalise its input"
        )
    return model


class _Codec:
    """Encoder and decoder for one model. Pieces are stored with plain spaces instead of U+2581."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocab_ids = range(processor.get_piece_size())
        self._byte_ids = [i for i in vocab_ids if processor.is_byte(i)]
        if len(self._byte_ids) != 256:
            raise ValueError("the model must have byte fallback")
        self._unknown = processor.unk_id()
        self._is_control = np.array([processor.is_control(i) for i in vocab_ids])
        special_ids = {
            self._unknown,
            *self._byte_ids,
            *np.flatnonzero(self._is_control).tolist(),
        }
        self._ids = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in vocab_ids
            if i not in special_ids
        }
        self._scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._prefix = (
            b" " if processor.encode("a", out_type=str)[0][0] == _SPACE_MARK else b""
        )

        id_to_bytes = {i: piece.encode() for piece, i in self._ids.items()}
        self._has_prefix = np.array(
            [id_to_bytes.get(i, b"")[:1] == b" " for i in vocab_ids]
        )
        self._has_prefix &= bool(self._prefix)
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        id_to_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(i, b"") for i in vocab_ids], pa.binary()
        )
        self._segment_ids = BoundedCache(self._encode_segment)

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self._scores)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of byte pairs that are safe to split: no piece or character spans them."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._ids):
            separable[list(piece[:-1]), list(piece[1:])] = False
        return separable.ravel()

    def _encode_segment(self, segment: bytes) -> bytes:
        ids = []
        for piece in self._encoder.split(segment.decode(errors="replace_each_byte")):
            piece_id = self._ids.get(piece)
            ids += (
                [self._byte_ids[byte] for byte in piece.encode()]
                if piece_id is None
                else [piece_id]
            )
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Split texts at boundaries no piece can span, and encode each distinct segment once."""
        texts = [
            text and self._prefix + text.replace(_SPACE_MARK.encode(), b" ")
            for text in texts
        ]
        data = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        byte_values = np.frombuffer(data, np.uint8).astype(np.uint16)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._separable.take(byte_values[:-1] << 8 | byte_values[1:])
        is_split[bounds] = True
        split_points = np.flatnonzero(is_split)

        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        )
        segments = segments.dictionary_encode()
        encoded = [
            self._segment_ids[segment] for segment in segments.dictionary.to_pylist()
        ]
        offsets, ids = _offsets_and_data(
            pa.array(encoded, pa.binary()).take(segments.indices)
        )
        counts = np.diff(offsets[np.searchsorted(split_points, bounds)]) // 4
        return list_array(counts, np.frombuffer(ids, np.int32))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids, stripping the leading space added during encoding."""
        row, ids = flatten(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown
        ).astype(int)
        bounds = np.searchsorted(row, np.arange(len(id_lists) + 1))
        offsets, data = _offsets_and_data(self._surfaces.take(ids))
        control_mask = (
            np.bincount(row[self._is_control[ids]], minlength=len(id_lists)) > 0
        )
        texts = []
        for start, end, has_control in zip(
            bounds[:-1].tolist(), bounds[1:].tolist(), control_mask
        ):
            if has_control:
                runs = groupby(range(start, end), lambda i: self._is_control[ids[i]])
                runs = [list(run) for is_control, run in runs if not is_control]
                spans = [(run[0], run[-1] + 1) for run in runs]
            else:
                spans = [(start, end)] if start < end else []
            parts = (
                data[offsets[span_start] : offsets[span_end]]
                for span_start, span_end in spans
            )
            text = "".join(str(part, "utf-8", "replace_each_byte") for part in parts)
            texts.append(
                text[1:] if spans and self._has_prefix[ids[spans[0][0]]] else text
            )
        return texts


def _offsets_and_data(values: pa.BinaryArray) -> tuple[np.ndarray, memoryview]:
    """Return the value offsets and data buffer of a newly built (unsliced) binary array."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(values).to_numpy())]
    ).astype(int)
    return offsets, memoryview(values.buffers()[2] or b"")[: offsets[-1]]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> _Codec:
    return _Codec(model)
