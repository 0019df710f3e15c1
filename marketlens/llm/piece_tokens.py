"""Encode documents with a SentencePiece model and decode them without loss.

No piece of the model crosses the start of a word, so a text may be cut at every single space
without changing its ids. Each distinct word is encoded once per task and its ids are reused;
long documents therefore cost no more per word than short ones.

The published model is a merge model (BPE). Its ids follow from merge order and not from the
best sum of piece scores, so words are encoded by the library instead of by a search over
score sums.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from marketlens.llm.words import in_slices

MODEL_FILE = "piece_bpe_32k.model"
MAX_CACHED_WORDS = 400_000
_WORD_START = re.compile(r"(?<=[^ ]) (?=[^ ])")


class PieceCodec:
    """Text to ids and back. Ids equal the library's, but for words it can't give back exactly:
    those are spelled in bytes, so that decoding always returns the text."""

    def __init__(self, model_path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = self._model.get_piece_size()
        self._byte_ids = [self._model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._space_id = self._model.piece_to_id("▁")
        self._bytes = [b"" if self._model.is_control(i) else
                       self._model.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
        for byte, piece in enumerate(self._byte_ids):
            self._bytes[piece] = bytes([byte])
        self._words: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self._words) > MAX_CACHED_WORDS:
            self._words.clear()
        new = [w for w in words if w not in self._words]
        for word, ids in zip(new, self._model.encode(new, num_threads=1)):
            if self.decode(ids) != word:
                ids = [self._space_id, *(self._byte_ids[b] for b in word.encode())]
            self._words[word] = np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [_WORD_START.split(t) if "  " in t or t[:1] == " " or t[-1:] == " "
                 else t.split(" ") if t else [] for t in texts]
        self._learn(set().union(*split))
        return [np.frombuffer(b"".join([self._words[w] for w in words]), "<i4") for words in split]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        ids = ids.tolist() if isinstance(ids, np.ndarray) else ids
        return b"".join([self._bytes[i] for i in ids]).decode("utf-8", "replace")[1:]


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, token_ids, exact) for every row; a null or empty text has no ids.

    ``exact`` says that decoding the ids gave the text back. ``model_path`` defaults to the
    model in the folder that TOKENIZER_DIR names, on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        for batch in in_slices(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = codec.encode(texts)
            sizes = np.array([len(x) for x in ids], np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                 pa.array([codec.decode(i) == t for i, t in zip(ids, texts)])],
                names=["doc_id", "n_tokens", "token_ids", "exact"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, token_ids array<int>, exact boolean")
