"""Token ids in Arrow files of equal-length sequences, and reading them back.

All documents' ids, each followed by an end id, form one stream in doc_id order. It is cut
into sequences of fixed length. Record batches hold fixed-size lists, so a trainer can map a
file into memory and take any sequence without copying. Ids have the narrowest unsigned type
that holds the vocabulary. Next to them, ``mask`` is false on padding, ``ends`` is true on each
document's last token, and ``doc_ids`` lists the documents that end in a sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.files import committed_file, open_folder
from marketlens.llm.shards import ordered_shards, with_shard
from marketlens.llm.words import in_slices
from marketlens.operators.joins import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
WORDS_PER_CALL = 50
# Larger slices repeat more words, which are encoded once for each slice.
SLICE_BYTES = 16 << 20
_SPACE = r"[\t-\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# Cutting at spaces is exact unless a space has white space on both sides.
_SPACE_RUN = rf"{_SPACE} {_SPACE}|^ | $"
_SPACE_EDGE = rf"^{_SPACE}|{_SPACE}$|^$"


def _schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(id_type, SEQUENCE_LENGTH)), ("mask", pa.list_(pa.bool_(), SEQUENCE_LENGTH)),
                      ("ends", pa.list_(pa.bool_(), SEQUENCE_LENGTH)), ("doc_ids", pa.list_(pa.int64()))])


class WordEncoder:
    """The tokenizer's ids of whole texts, with every distinct word of a batch encoded once."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.min_scalar_type(max(vocabulary.values()))
        # In this alphabet, each character of a token stands for one byte.
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.id_type) for x in found]

    def _encode_words(self, words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """(ids of the words one after the other, number of ids of each), each after a space.

        Many words go into one call; the ids' lengths in bytes tell where each word ends.
        Words with white space at an edge would merge with their neighbours and go alone.
        """
        alone = pc.match_substring_regex(words, _SPACE_EDGE).to_numpy(zero_copy_only=False)
        cuts = np.unique(np.concatenate([np.arange(0, len(words), WORDS_PER_CALL), np.flatnonzero(alone),
                                         np.flatnonzero(alone) + 1, [len(words)]]))
        listed = words.to_pylist()
        ids = self._encode([" " + " ".join(listed[a:b]) for a, b in zip(cuts[:-1], cuts[1:])])
        stops = np.cumsum(self._bytes[np.concatenate(ids)]) if ids else np.empty(0, np.int64)
        word_stops = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1)
        return ids, np.diff(np.searchsorted(stops, word_stops, side="right"), prepend=0)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _SPACE_RUN)
        for special in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        # Texts that can't be cut count as one first word.
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        words = split.flatten()
        firsts = self._encode(pc.if_else(whole, texts, words.take(pa.array(starts))).to_pylist())
        later = np.ones(len(words), bool)
        later[starts] = False
        coded = words.filter(pa.array(later)).dictionary_encode()
        ids, sizes = self._encode_words(coded.dictionary)
        places = np.empty(len(words), np.int64)
        places[later] = coded.indices.to_numpy()
        places[starts] = len(sizes) + np.arange(len(firsts))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([sizes, [len(x) for x in firsts]]))])
        known = pa.LargeListArray.from_arrays(
            pa.array(offsets.astype(np.int64)), pa.array(np.concatenate([*ids, *firsts])))
        found = known.take(pa.array(places))
        return np.split(found.flatten().to_numpy(), found.offsets.to_numpy()[starts[1:]])


def _write_file(folder: str, shard: int, id_type: np.dtype,
                rows: Iterator[tuple[int | None, np.ndarray]]) -> dict:
    ids, ends, docs, total = [], [], [], 0
    block = SEQUENCE_LENGTH * SEQUENCES_PER_BATCH
    name = f"tokens-{shard:06d}.arrow"
    schema = _schema(pa.from_numpy_dtype(id_type))
    with committed_file(folder, name) as out, pa.ipc.new_file(out, schema) as writer:
        def flush(last: bool) -> None:
            nonlocal ids, ends, docs
            flat = np.concatenate(ids) if ids else np.empty(0, id_type)
            use = len(flat) if last else len(flat) // block * block
            padded = -(-use // SEQUENCE_LENGTH) * SEQUENCE_LENGTH
            values, last_token = np.zeros(padded, id_type), np.zeros(padded, bool)
            values[:use] = flat[:use]
            closed = int(np.searchsorted(ends, use))
            at = np.array(ends[:closed], np.int64)
            last_token[at] = True
            offsets = np.searchsorted(at, np.arange(0, padded + 1, SEQUENCE_LENGTH)).astype(np.int32)
            table = pa.Table.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(values), SEQUENCE_LENGTH),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(padded) < use), SEQUENCE_LENGTH),
                pa.FixedSizeListArray.from_arrays(pa.array(last_token), SEQUENCE_LENGTH),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(docs[:closed], pa.int64()))],
                schema=schema)
            writer.write_table(table, max_chunksize=SEQUENCES_PER_BATCH)
            ids, ends, docs = [flat[use:]], [e - use for e in ends[closed:]], docs[closed:]

        held = 0
        for doc_id, tokens in rows:
            held, total = held + len(tokens), total + len(tokens)
            ids.append(tokens)
            ends.append(held - 1)
            docs.append(doc_id)
            if held >= block:
                flush(last=False)
                held = len(ids[0])
        flush(last=True)
    return {"file": name, "shard": shard, "tokens": total}


def write_tokens(documents: DataFrame, folder: str, tokenizer_path: str | None = None,
                 shards: int | None = None) -> DataFrame:
    """Encode all documents into ``folder`` and return the manifest (file, shard, tokens).

    ``folder`` must exist and be shared by all executors. A null text counts as empty and so
    adds only its end id. ``tokenizer_path`` defaults to the file in the folder that
    TOKENIZER_DIR names. There is one file per shard.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end = np.array([END_ID], encoder.id_type)

        def rows() -> Iterator[tuple[int, int | None, np.ndarray]]:
            for batch in in_slices(batches, 2, SLICE_BYTES):
                for shard, doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                              encoder.encode(batch.column(2))):
                    yield shard, doc_id, np.concatenate([ids, end])

        stream = rows()
        head = next(stream, None)
        while head:
            shard = head[0]

            def of_shard() -> Iterator[tuple[int | None, np.ndarray]]:
                nonlocal head
                while head and head[0] == shard:
                    yield head[1:]
                    head = next(stream, None)
            yield pa.RecordBatch.from_pylist([_write_file(folder, shard, encoder.id_type, of_shard())])

    documents = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    count = shards or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = ordered_shards(documents, "doc_id", count)
    placed = (with_shard(documents, "doc_id", cuts).select("shard", "doc_id", "text")
              .repartitionById(max(1, len(cuts)), F.col("shard").cast("int"))
              .sortWithinPartitions("shard", "doc_id"))
    return materialize(placed.mapInArrow(write, "file string, shard long, tokens long"))


def _read_file(source: pa.NativeFile) -> Iterator[tuple[int | None, int, int, int]]:
    """(doc_id, first token's place in the file, number of tokens, checksum) per document."""
    reader = pa.ipc.open_file(source)
    place, size, checksum = 0, 0, 0
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        ids, mask, ends = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in range(3))
        ids, used, at = ids.astype("<u4"), int(np.count_nonzero(mask)), 0
        stops = (np.flatnonzero(ends) + 1).tolist()
        for doc_id, stop in zip(batch.column(3).flatten().to_pylist(), stops):
            size, checksum = size + stop - at, zlib.crc32(ids[at:stop], checksum)
            yield doc_id, place, size, checksum
            place, at, size, checksum = place + size, stop, 0, 0
        size, checksum = size + used - at, zlib.crc32(ids[at:used], checksum)


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from the files in ``manifest``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_file(f"{path}/{name}") as source:
                    rows = [(d, before + p, n, c) for d, p, n, c in _read_file(source)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)], names=names)

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return files.repartition(max(1, manifest.count()), "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
