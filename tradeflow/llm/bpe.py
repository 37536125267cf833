"""Byte-pair encoding and decoding of whole corpora over a table of distinct words.

Texts repeat their words, so the tokenizer sees each distinct word once.  Texts
are split where the tokenizer itself always splits, the distinct words are
encoded into a table, and the ids are joined back by position: frequent words,
a table of bounded size, inside the tasks that read the texts; all other words
in a shuffled join, whose result is stored before the texts are put together, so
that the shuffle files of both steps never lie on disk at once.  Decoding looks
every id up in the id-to-piece table.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from tradeflow.llm.frames import read_table, return_memory
from tradeflow.session import stage

FREQUENT = 1_000_000          # words whose ids every task holds
LONGEST = 64                  # characters of such a word; this and their number bound the broadcast
TOKENIZER_FILE = "byte_bpe_50k.json"

SLICE = 200                   # texts whose ids a task puts together before it hands them on

# Unicode white space, apart from the blank and the line feed.
_OTHER_SPACES = "\t\v\f\r\x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_SPACE = " \n" + _OTHER_SPACES
# A byte-level tokenizer always begins a new piece at a word with its leading blank and at a run of
# white space, which leaves its last character to the word that follows.
_WORD = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Words are kept without the blank that most of them begin with; this marks those kept as they are.
_AS_IS = "\n\n"


@functools.cache
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer, loaded once in each Python process; tasks share the cores, so it starts no threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_text(word: str) -> str:
    """The part of a text that a word of ``splitter`` stands for."""
    if word.startswith(_AS_IS):
        return word[2:]
    return word if word.startswith("\n") else " " + word


def added_tokens(definition: str) -> list[str]:
    """Texts that the tokenizer cuts out before anything else, longest first."""
    return sorted((t.content for t in load_tokenizer(definition).get_added_tokens_decoder().values()), key=len, reverse=True)


def splitter(added: list[str]) -> Callable[[str], list[str]]:
    """A function that cuts a text into words whose encodings, joined, are the encoding of the text.

    Added tokens are cut out first, as the tokenizer does; each is a word of its own.
    """
    special = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
    kept = lambda w: w[1:] if w[0] == " " and w[1:2] not in ("", "\n") else _AS_IS + w

    def split(text: str) -> list[str]:
        if not text:
            return []
        if any(a in text for a in added):
            return [w for i, p in enumerate(special.split(text)) for w in ([_AS_IS + p] if i % 2 else map(kept, _WORD.findall(p)))]
        return list(map(kept, _WORD.findall(text)))
    return split


def batch_splitter(added: list[str]) -> Callable[[pa.RecordBatch], Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]]:
    """A function that cuts the column text of a batch into words like those of ``splitter``.

    It parts the batch in two; each part comes with the words of all its texts in a row and the number in each text.
    Texts with only single blanks and line feeds between words, the usual case, are cut by Arrow.
    """
    split = splitter(added)
    unusual = "|".join([rf"^$|^[ \n]|[ \n]$|[ \n][ \n]|[{_OTHER_SPACES}]", *map(re.escape, added)])

    def parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
        text = pc.fill_null(batch.column("text"), "")
        others = pc.match_substring_regex(text, unusual)
        usual = pc.invert(others)
        if usual.true_count:
            marked = pc.binary_join_element_wise(_AS_IS, pc.replace_substring(text.filter(usual), "\n", " \n"), "")
            words = pc.split_pattern(marked, " ")
            yield batch.filter(usual), words.flatten(), pc.list_value_length(words).to_numpy()
        if others.true_count:
            words = list(map(split, text.filter(others).to_pylist()))
            yield batch.filter(others), pa.array(itertools.chain(*words), pa.string()), np.fromiter(map(len, words), np.int32, len(words))
    return parts


def pieces_of(tokenizer: Tokenizer) -> list[bytes]:
    """The id-to-piece table: the bytes each id stands for.

    Byte-level vocabularies write printable bytes as themselves and the others as the characters from
    U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    out = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        out[i] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return out


@functools.cache
def load_pieces(definition: str) -> list[bytes]:
    """The id-to-piece table, made once in each Python process."""
    return pieces_of(load_tokenizer(definition))


def id_type(definition: str) -> np.dtype:
    """The smallest integers that hold every id; word tables keep the ids of a word as bytes of this type."""
    return np.min_scalar_type(len(load_pieces(definition)))


def _objects(column: pa.Array | pa.ChunkedArray) -> list:
    """Strings or bytes as Python objects, several times faster than ``to_pylist`` makes them."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _binary(edges: Sequence[int], data: np.ndarray) -> pa.Array:
    """The pieces of the bytes of ``data`` between each edge and the next."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(np.array(edges, np.int32)), pa.py_buffer(data)])


def word_table(docs: DataFrame, definition: str) -> DataFrame:
    """Every distinct word of ``docs.text`` once: word, n (occurrences) and ids (see ``id_type``)."""
    added = added_tokens(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        split = batch_splitter(added)
        for batch in batches:
            for _, words, _ in split(batch):
                counts = words.value_counts()
                table = pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], names=["word", "n"])
                yield table.sort_by("word")         # neighbours alike: the shuffle compresses them better

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words without white space are encoded as one line: each begins with the only blank of its pieces."""
        return_memory()
        tokenizer = load_tokenizer(definition)
        begins, packed = np.array([piece.startswith(b" ") for piece in load_pieces(definition)]), id_type(definition)
        encoded = lambda texts: [np.array(e.ids, packed) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        with_ids = lambda words, ids: pa.RecordBatch.from_arrays([*words.columns, ids], names=["word", "n", "ids"])
        for batch in batches:
            spaced = pc.match_substring_regex(batch.column("word"), f"^$|[{_SPACE}]")
            usual, others = batch.filter(pc.invert(spaced)), batch.filter(spaced)
            if usual.num_rows:
                ids, = encoded([" " + " ".join(_objects(usual.column("word")))])
                yield with_ids(usual, _binary([*(np.flatnonzero(begins[ids]) * packed.itemsize), ids.nbytes], ids))
            if others.num_rows:
                ids = encoded(list(map(word_text, _objects(others.column("word")))))
                yield with_ids(others, pa.array([x.tobytes() for x in ids], pa.binary()))

    words = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stage(words.mapInArrow(encode, "word string, n long, ids binary"), "words", "zstd")


def by_frequency(table: DataFrame, most: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """The most frequent words, at most ``most``, and all others: a count that few enough words reach parts them.

    Words of more than LONGEST characters are never among the frequent ones.
    """
    short, step = F.length("word") <= LONGEST, F.floor(F.log2("n") * 8)
    reached = table.where(short).groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()      # a few hundred rows
    total = list(itertools.accumulate(r["count"] for r in reached))
    fits = [r.step for r, t in zip(reached, total) if t <= most]
    often = short & (step >= (fits[-1] if fits else 1 << 30))
    return table.where(often), table.where(~often)


def _results(new: str, function: Callable | None, definition: str) -> tuple[StructType, Callable]:
    """The fields of the DDL string ``new``, and what turns a column doc and arrays of ids into a batch with them."""
    from pyspark.sql.pandas.types import to_arrow_type
    fields = StructType.fromDDL(new)
    types = [to_arrow_type(f.dataType) for f in fields]

    def batch_of(doc: pa.Array, texts: list[np.ndarray]) -> pa.RecordBatch:
        pieces = load_pieces(definition)
        rows = [function(ids, pieces) for ids in texts] if function else [(ids,) for ids in texts]
        return pa.RecordBatch.from_arrays([doc, *[pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]],
                                          names=["doc", *fields.names])
    return fields, batch_of


def _packed(table: pa.Table, column: str) -> bytes:
    """One column as Arrow bytes: a million words take a few megabytes of the driver this way, not hundreds."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.select([column]).schema) as out:
        out.write_table(table.select([column]))
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> list:
    return _objects(pa.ipc.open_stream(data).read_all().column(0))


def encode_texts(docs: DataFrame, definition: str, keep: list[str], frequent: int = FREQUENT,
                 new: str = "ids array<int>", function: Callable | None = None) -> DataFrame:
    """Columns doc (struct of ``keep``) and ids, the encoding of ``docs.text``; a null text has no ids.

    With ``new`` and ``function``, the columns that ``map_ids`` would make of ids take its place.
    ``definition`` is the JSON text of a byte-level BPE tokenizer.  ``docs`` is read twice and must give
    its rows in the same order each time, as a stored table does.
    """
    table, added = word_table(docs, definition), added_tokens(definition)
    hot, others = by_frequency(table, frequent)
    hot = hot.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    context = docs.sparkSession.sparkContext         # no task needs both, so they travel apart
    hot_words, hot_ids = context.broadcast(_packed(hot, "word")), context.broadcast(_packed(hot, "ids"))
    fields, batch_of = _results(new, function, definition)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
        """Parts of the batches with their words, the number of words in each text, and each word's place among the frequent, or 0."""
        return_memory()
        split = batch_splitter(added)
        place = {w: i for i, w in enumerate(_unpacked(hot_words.value), 1)}
        for batch in batches:
            for part, words, number in split(batch):
                distinct = words.dictionary_encode()
                codes = np.fromiter(map(place.get, _objects(distinct.dictionary), itertools.repeat(0)), np.uint32, len(distinct.dictionary))
                yield part, words, number, codes[distinct.indices.to_numpy()]

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, number, codes in coded(batches):
            at = np.flatnonzero(codes == 0)
            text = np.repeat(np.arange(len(number)), number)[at]
            place = (at - (np.cumsum(number) - number)[text]).astype(np.uint32)
            place = _binary(range(0, place.nbytes + 1, place.itemsize), place)
            yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(text)), place, words.take(pa.array(at))],
                                             names=["row", "place", "word"])

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, codes in coded(batches):
            ends = np.cumsum(number).tolist()
            packed = [zlib.compress(codes[i:j].view(np.uint8).reshape(-1, 4).T.tobytes(), 1) for i, j in itertools.pairwise([0, *ends])]
            yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("row"), pa.array(packed, pa.binary())],
                                             names=["doc", "row", "codes"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the ids of frequent and other words of each text in order."""
        return_memory()
        packed_ids = id_type(definition)
        unpack = lambda words: (np.frombuffer(b"".join(words), packed_ids), np.fromiter(map(len, words), np.int64, len(words)) // packed_ids.itemsize)
        values, count = unpack([b"", *_unpacked(hot_ids.value)])
        first = np.cumsum(count) - count
        head = 4 // packed_ids.itemsize         # the place of a word stands before its ids
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            codes = [np.frombuffer(zlib.decompress(c), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
                     for c in _objects(batch.column("codes"))]
            ends = np.cumsum([0, *map(len, codes)])
            codes = np.concatenate(codes)
            begin, n = first[codes], count[codes]
            others = batch.column("others")
            tail, length = unpack(_objects(others.flatten()))
            starts = np.cumsum(length) - length
            at = tail[starts[:, None] + np.arange(head)].view(np.uint32).ravel()
            at = at + np.repeat(ends[:-1], pc.fill_null(pc.list_value_length(others), 0).to_numpy())
            begin[at], n[at] = len(values) + starts + head, length - head
            last = np.concatenate([[0], np.cumsum(n)])
            ids = np.concatenate([values, tail])[np.repeat(begin - last[:-1], n) + np.arange(last[-1])].astype(np.int32)
            out = [ids[i:j] for i, j in itertools.pairwise(last[ends].tolist())]
            yield batch_of(batch.column("doc"), out)

    doc = StructField("doc", StructType([docs.schema[c] for c in keep]), False)
    row = F.monotonically_increasing_id().alias("row")
    packed = docs.select(F.struct(*keep).alias("doc"), row, "text").mapInArrow(
        known, StructType([doc, *StructType.fromDDL("row long, codes binary").fields]))
    found = stage(docs.select(row, "text").mapInArrow(rare, "row long, place binary, word string")
                  .join(others.select("word", "ids"), "word").select("row", F.concat("place", "ids").alias("found")), "places", "zstd")
    others = found.groupBy("row").agg(F.collect_list("found").alias("others"))
    return packed.join(others, "row", "left").select("doc", "codes", "others").mapInArrow(
        assemble, StructType([doc, *fields.fields]))


def map_ids(encoded: DataFrame, definition: str, new: str, function: Callable) -> DataFrame:
    """Columns doc and ``new`` of ``encoded``: ``function`` gets an array of ids and the id-to-piece table."""
    fields, batch_of = _results(new, function, definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            yield batch_of(batch.column("doc"), [ids.values.to_numpy() for ids in batch.column("ids")])

    return encoded.mapInArrow(run, StructType([encoded.schema["doc"], *fields.fields]))


def decoded(ids: np.ndarray, pieces: list[bytes]) -> str:
    """The text of an array of ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Columns doc and text, the decoded ``encoded.ids``."""
    return map_ids(encoded, definition, "text string", lambda ids, pieces: (decoded(ids, pieces),))


def _digest(ids: np.ndarray, pieces: list[bytes]) -> tuple[int, str, str]:
    text = decoded(ids, pieces).encode()
    return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(text).hexdigest()


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the ids and of the text decoded from them, for every row of ``docs``."""
    new = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode_texts(docs, definition, ["doc_id"], new=new, function=_digest).select("doc.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def read_definition(folder: str | None = None) -> str:
    """The tokenizer definition in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents of a folder."""
    return encoding_digests(read_table(spark, folder, "documents").select("doc_id", "text"), read_definition())
