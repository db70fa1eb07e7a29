"""Token ids of a corpus in flat binary files that a training job maps into memory.

The documents stand in ascending order of their ids, in one pair of files for each range of them: ``.ids``
holds nothing but unsigned little-endian token ids, of 16 bits where the vocabulary allows and 32 otherwise,
and ``.docs`` has two 64-bit numbers for every document, its id and the place in ``.ids`` where it ends.
A table of the files tells how many ids precede each of them, by a prefix sum over their counts.
"""

from __future__ import annotations

import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeledger.functions.stores import is_local, local_path, store_of
from lakeledger.llm.common import Remembered, range_cuts, stored
from lakeledger.session import new_run_dir

# Words that a worker remembers in each of two generations.
REMEMBERED = 300_000
DOCUMENT = np.dtype([("doc_id", "<i8"), ("end", "<i8")])
# Stands in the files for a null id.
NO_ID = -(1 << 63)
# Documents that are handed back at once.
ROWS = 10_000
# Letters whose case and bytes never depend on their neighbours. The dotted capital I becomes two characters.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-џ"
MARKS = "!-/:-@[-`{-~"
LETTER, PLAIN = re.compile(f"[{LETTERS}]"), re.compile(f"[{LETTERS}0-9{MARKS}]+")
# What the vocabulary keeps apart within a word: short endings, letters, each digit, and other marks.
PIECES = re.compile(f"'(?:[sStTmMdD]|[rRvV][eE]|[lL][lL])|[{LETTERS}]+|[0-9]|[{MARKS}]+")
# Python takes these control characters for white space, but the vocabulary does not.
CONTROLS = "\x1c\x1d\x1e\x1f"


class WordEncoder:
    """Encodes texts word by word with a vocabulary that drops white space and has no capitals.

    No token of such a vocabulary spans white space, so the ids of a text are those of its words, and the
    library is asked only once for each frequent word. Rare words are most of that work: they are put together
    from known pieces where they have several, and letters go straight to the library's merges, as there is
    nothing to normalize or to split in them. ``vocabulary`` is the text of its JSON file. Names of special
    tokens in a text are ordinary text.
    """

    def __init__(self, vocabulary: str, id_type: str):
        self.vocabulary, self.id_type = vocabulary, id_type
        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = True
        self.merges = self.library.model
        normal, split = self.library.normalizer.normalize_str, self.library.pre_tokenizer.pre_tokenize_str
        # How the merges spell each letter.
        self.spelling = {ord(c): split(normal(c))[0][0] for c in map(chr, range(ord("џ") + 1)) if LETTER.match(c)}
        self.known = Remembered(self._word, REMEMBERED)

    def __reduce__(self):
        # Each worker that gets the encoder builds its own, and keeps its words for later tasks.
        return WordEncoder, (self.vocabulary, self.id_type)

    def _flat(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.id_type).tobytes()

    def _word(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain and len(pieces := PIECES.findall(word)) > 1:
            return b"".join(map(self.known.__getitem__, pieces))
        if plain and LETTER.match(word):
            return self._flat([token.id for token in self.merges.tokenize(word.translate(self.spelling))])
        return self._flat(self.library.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as flat binary data."""
        if any(control in text for control in CONTROLS):
            return self._flat(self.library.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.known.__getitem__, text.split()))


def write(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Write the ids of all ``docs``, each followed by ``end_id``, into a new folder; returns the table of its files.

    Null texts count as empty. A null ``doc_id``, an integer otherwise, comes first; equal ids are ordered by
    their tokens. Other columns are ignored, and an empty table gives no files. Texts are encoded where they are
    read, and only ids are shuffled. Each task writes files with names of their own, and the table lists those of
    finished tasks, so one that is tried again leaves no trace in it.

    The table has ``part``, the ``path`` of its files without the ending, ``id_type``, ``documents`` and
    ``tokens`` in it, and ``first_document`` and ``first_token``, the numbers of those in all parts before it.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(range_cuts(docs, tasks), dtype=np.int64)
    library = Tokenizer.from_file(vocabulary)
    id_type = "<u2" if max(library.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    sent = spark.sparkContext.broadcast(WordEncoder(library.to_str(), id_type))
    folder = new_run_dir(spark, "token-files")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = sent.value, np.array([end_id], dtype=id_type).tobytes()
        for batch in batches:
            doc_ids, texts = batch.columns
            ids = pa.array([encoder.encode(text.as_py() or "") + end for text in texts], pa.binary())
            ranges = np.searchsorted(cuts, doc_ids.fill_null(NO_ID).to_numpy(zero_copy_only=False), side="right")
            yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), doc_ids, ids], ["range", "doc_id", "ids"])

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = tokens = records = None
        count = width = end = part = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if store is None:
                part, width = batch.column(0)[0].as_py(), np.dtype(id_type).itemsize
                path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}"
                store, inner = store_of(path)
                store.create_dir(inner.rpartition("/")[0])
                tokens, records = store.open_output_stream(inner + ".ids"), store.open_output_stream(inner + ".docs")
            ids = batch.column(2)
            rows = np.empty(batch.num_rows, dtype=DOCUMENT)
            rows["doc_id"] = batch.column(1).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            rows["end"] = end + np.cumsum([len(i.as_buffer()) // width for i in ids])
            for i in ids:
                tokens.write(i.as_buffer())
            records.write(rows.tobytes())
            count, end = count + len(rows), int(rows["end"][-1])
        if store is not None:
            tokens.close()
            records.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "id_type": id_type, "documents": count, "tokens": end}])

    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "range int, doc_id long, ids binary")
    sorted_ids = encoded.repartitionById(tasks, F.col("range")).sortWithinPartitions("range", "doc_id", "ids")
    parts = stored(sorted_ids.mapInArrow(save, "part long, path string, id_type string, documents long, tokens long"), "token-parts")
    # One row for each file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    return parts.select("*", total("documents").alias("first_document"), total("tokens").alias("first_token"))


def mapped(path: str, dtype: np.dtype) -> np.ndarray:
    """The values of a binary file, mapped into memory where the store allows it."""
    if is_local(path):
        return np.memmap(local_path(path), dtype=dtype, mode="r")
    store, inner = store_of(path)
    with store.open_input_file(inner) as file:
        return np.frombuffer(file.read_buffer(), dtype=dtype)


def read(parts: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. The checksum is taken over ids of 32 bits, so it does
    not depend on the width in the file. Each task maps one file at a time.
    """
    layout = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids, documents = mapped(part["path"] + ".ids", np.dtype(part["id_type"])), mapped(part["path"] + ".docs", DOCUMENT)
            start = 0
            for at in range(0, len(documents), ROWS):
                found = np.array(documents[at : at + ROWS])
                starts = np.concatenate(([start], found["end"][:-1]))
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, found["end"])]
                start = found["end"][-1]
                doc_ids = pa.array(found["doc_id"], mask=found["doc_id"] == NO_ID)
                columns = [doc_ids, pa.array(part["first_token"] + starts), pa.array(found["end"] - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema=layout)

    tasks = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = parts.select("part", "path", "id_type", "first_token").repartitionById(tasks, F.col("part").cast("int"))
    return placed.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


class TokenCorpus(Sequence):
    """The ids of all documents by number, for a training job: ``corpus[n]`` is the n-th in ascending order of ids.

    ``parts`` are the rows of the table of files; a file is mapped when a document in it is first asked for.
    """

    def __init__(self, parts: list[Row]):
        self.parts = sorted(parts, key=lambda part: part["first_document"])
        self.firsts = [part["first_document"] for part in self.parts]
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __len__(self) -> int:
        return sum(part["documents"] for part in self.parts)

    def __getitem__(self, number: int) -> np.ndarray:
        if not 0 <= number < len(self):
            raise IndexError(number)
        at = bisect_right(self.firsts, number) - 1
        part = self.parts[at]
        if at not in self.open:
            self.open[at] = mapped(part["path"] + ".ids", np.dtype(part["id_type"])), mapped(part["path"] + ".docs", DOCUMENT)
        ids, documents = self.open[at]
        own = number - self.firsts[at]
        return ids[documents["end"][own - 1] if own else 0 : documents["end"][own]]
