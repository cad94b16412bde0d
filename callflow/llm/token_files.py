"""Token ids of a corpus in compact files: canonical, length-limited Huffman codes.

Writing takes three passes. Texts are tokenized once and stored; ids are counted over the whole
corpus and every id gets a code of at most ``MOST_BITS`` bits; documents, in ascending id order, are
packed into blocks. A block is one row of a Parquet table, so Spark's commit protocol covers it:

* ``ids``, ``sizes``: the documents it holds and their number of tokens,
* ``start``: number of ids in all earlier blocks,
* ``bits``: the codes, most significant bit first,
* ``checkpoints``: bit offset of every ``STRIDE``-th id, from which decoding can begin.

``codes`` beside the blocks holds each id's code length; canonical codes follow from these alone.
Any block decodes on its own: one table lookup gives the next id and its length, and all
checkpoints of a block advance together.

Null texts count as empty (only the end id). Rows with a null id come first; repeated ids stay
next to each other, in an order that their content fixes. An empty table gives an empty file set. Other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callflow.llm.common import Memo, ended_words, kept_by_worker, map_texts, stored

MOST_BITS = 20
STRIDE = 256
BLOCK_IDS = 1 << 20
#: Words whose ids a worker remembers: about 100 MB.
KEPT_WORDS = 500_000


class Encoder:
    """Ids of whole texts, tokenizing each distinct word once.

    The vocabulary's pattern never joins text across white space, so a text's ids are those of its
    words in turn. The letters of plain words go to the BPE model, many at a time; all other words, and texts that
    hold a special token's string, go through the tokenizer's whole pipeline.
    """

    #: Letters that have one lower-case form of their own, then ASCII marks and digits.
    PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[\x00-&(-@\[-`{-\x7F]*)$"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = CharDelimiterSplit(" ")
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.shown = [(c, byte_level.pre_tokenize_str(c)[0][0]) for c in map(chr, range(0xDF, 0x100))]
        [self.stop] = self.model.encode("!").ids
        self.letters: dict[str, bytes] = {}
        self.others = Memo(self._whole, KEPT_WORDS // 5)  # words that are not plain, and the marks behind plain ones

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=f"<u{self.width}").tobytes()

    def _letters(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words of lower-case letters."""
        new = [w for w in words if w not in self.letters]
        for part in (new[k:k + 10_000] for k in range(0, len(new), 10_000)):
            text = " ! ".join([*part, ""])
            for letter, shown in self.shown:
                text = text.replace(letter, shown)
            found = np.array(self.model.encode_batch_fast([text])[0].ids, dtype=f"<u{self.width}")
            ends = np.flatnonzero(found == self.stop)
            ids, starts = found.tobytes(), [0, *((ends + 1) * self.width).tolist()]
            self.letters.update(zip(part, [ids[a:b] for a, b in zip(starts, (ends * self.width).tolist())], strict=True))
        out = [self.letters[w] for w in words]
        if len(self.letters) > KEPT_WORDS:
            self.letters = dict(zip(words, out, strict=True))
        return out

    def _words(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of distinct words."""
        letters, marks = (x.dictionary_encode() for x in pc.extract_regex(words, self.PLAIN).flatten())
        lower = pc.utf8_lower(letters.dictionary).dictionary_encode()
        begin = pa.array(self._letters(lower.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(lower.indices).take(letters.indices)
        rest = pa.array([self.others[m] for m in marks.dictionary.to_pylist()], pa.binary()).take(marks.indices)
        plain = pc.binary_join_element_wise(begin, rest, b"")
        others = [self.others[w] for w in words.filter(plain.is_null()).to_pylist()]
        self.others.trim()
        return pc.replace_with_mask(plain, plain.is_null(), pa.array(others, pa.binary()))

    def encode_all(self, texts: pa.StringArray, end: bytes = b"") -> pa.BinaryArray:
        """Each text's ids, then ``end``, as little-endian integers of ``width`` bytes, which the size of the vocabulary sets."""
        split = ended_words(texts)
        found = split.flatten().dictionary_encode()
        ids = pc.if_else(pc.equal(found.dictionary, ""), end, self._words(found.dictionary))
        out = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(found.indices)), b"")
        special = np.zeros(len(texts), dtype=bool)
        for s in self.special:
            special |= pc.match_substring(texts, s).fill_null(False).to_numpy(zero_copy_only=False)
        whole = [self._whole(t) + end for t in texts.filter(pa.array(special)).to_pylist()]
        return pc.replace_with_mask(out, pa.array(special), pa.array(whole, pa.binary())) if whole else out

    def encode(self, text: bytes) -> bytes:
        """The ids of one text."""
        return self.encode_all(pa.array([text.decode()]))[0].as_py()


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``most`` bits (package-merge); 0 for symbols without a count."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), dtype=np.uint8)
    if len(used) <= 1:
        out[used] = 1
        return out
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} symbols need codes of more than {most} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(most):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(weights))  # which of the merged items are symbols
        merged = both[order]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for symbols in reversed(levels):
        n = int(symbols[:take].sum())
        out[used[:n]] += 1  # the n lightest symbols are among the chosen items
        take = 2 * (take - n)
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), dtype=np.uint32)
    code, before = 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for symbol in order[np.searchsorted(lengths[order], 1):].tolist():
        bits = int(lengths[symbol])
        code <<= bits - before
        codes[symbol], before = code, bits
        code += 1
    return codes


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every value of the next ``MOST_BITS`` bits: the id they begin with times 32, plus its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[np.searchsorted(lengths[order], 1):]
    spans = 1 << (MOST_BITS - lengths[order].astype(np.int64))
    table = np.ones(1 << MOST_BITS, dtype=np.uint32)
    table[:spans.sum()] = np.repeat(order * 32 + lengths[order], spans)
    return table


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of ``ids`` and its checkpoints."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    total = int(ends[-1]) if len(ids) else 0
    out = np.zeros(total // 8 + 8, dtype=np.uint8)
    # a code of at most 20 bits touches at most 4 bytes; those of different ids never share a bit
    value = codes[ids].astype(np.uint64) << (32 - size - starts % 8).astype(np.uint64)
    first = starts // 8
    new = np.flatnonzero(np.diff(first, prepend=-1))  # ids that begin in another byte than the one before
    for k in range(4 if len(ids) else 0):
        part = (value >> np.uint64(24 - 8 * k)).astype(np.uint8)
        out[first[new] + k] |= np.bitwise_or.reduceat(part, new)
    return out[:(total + 7) // 8].tobytes(), starts[::STRIDE]


def unpack(bits: bytes, checkpoints: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a bit stream; all checkpoints decode side by side."""
    raw = np.frombuffer(bits + b"\0" * 8, dtype=np.uint8).astype(np.uint32)
    words = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    at = checkpoints.astype(np.int64).copy()
    out = np.zeros((len(at), STRIDE), dtype=np.uint32)
    last = len(words) - 1
    for k in range(STRIDE):
        value = (words[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MOST_BITS)
        found = table[value]
        out[:, k] = found >> 5
        at += found & 31
    return out.reshape(-1)[:n]


def tokenize(docs: DataFrame, tokenizer: str, *, end: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, tokens) of each text; ``tokens`` holds little-endian ids of two or four bytes with ``end`` last."""
    def rows(batch, encoder):
        tokens = encoder.encode_all(batch.column("text"), end.to_bytes(encoder.width, "little"))
        return {"id": batch.column("id"), "n_tokens": pc.divide(pc.binary_length(tokens), encoder.width), "tokens": tokens}

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, {"id": id_column, "text": text_column}, f"id {kind}, n_tokens bigint, tokens binary",
                     rows, lambda: (kept_by_worker(("encoder", tokenizer), lambda: Encoder(tokenizer)),))


def _ids(tokens: bytes, n: int) -> np.ndarray:
    return np.frombuffer(tokens, dtype=f"<u{len(tokens) // n}")  # a text has its end id at least


def count_ids(tokens: DataFrame) -> DataFrame:
    """(token, n) over the whole corpus; each task adds up its own ids before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids = np.concatenate([np.zeros(0, np.uint32), *map(_ids, *(batch.column(c).to_pylist() for c in ("tokens", "n_tokens")))])
            n = np.bincount(ids, minlength=len(total))
            n[:len(total)] += total
            total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    return tokens.select("tokens", "n_tokens").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, end: int = 1, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Tokenize ``docs`` and write ``path/blocks`` and ``path/codes``.

    ``path`` must be new and, on a cluster, in a store that all executors reach.
    """
    spark = docs.sparkSession
    tokens = stored(tokenize(docs, tokenizer, end=end, id_column=id_column, text_column=text_column), "tokens")
    counted = count_ids(tokens).toPandas()  # at most one row for each id of the vocabulary
    counts = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 1, dtype=np.int64)
    counts[counted["token"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(bytes(lengths),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, names, held, size, start, number = None, [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            bits, checkpoints = pack(ids, codes, lengths)
            columns = [[part], [number], [start], [len(ids)], [names], [[len(h) for h in held]], [bits],
                       [checkpoints.astype("<i8").tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, fields, strict=True)],
                                              schema=fields)

        for batch in batches:
            for p, name, ids, n in zip(*(batch.column(c).to_pylist() for c in ("part", "id", "tokens", "n_tokens")), strict=True):
                part = p
                names.append(name)
                held.append(_ids(ids, n))
                size += n
                if size >= BLOCK_IDS:
                    yield block()
                    names, held, start, size, number = [], [], start + size, 0, number + 1
        if held:
            yield block()

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    kind = tokens.schema["id"].dataType.simpleString()
    schema = (f"part int, block bigint, start bigint, n bigint, ids array<{kind}>, sizes array<bigint>, bits binary, "
              "checkpoints binary")
    fields = to_arrow_schema(_parse_datatype_string(schema))
    # Spark samples the sort columns on the driver: a hash stands for the ids there
    order = ["id", "n_tokens", "mark"]
    ranges = tokens.withColumn("mark", F.xxhash64("tokens")).repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumn("part", F.spark_partition_id()).select("part", "id", "tokens", "n_tokens").mapInArrow(run, schema) \
        .write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every block: (id, start, n_tokens, tokens) for each document."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first()["lengths"], dtype=np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # one row a written partition
    before = dict(zip([p["part"] for p in parts], np.cumsum([0, *[p["n"] for p in parts]]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                b = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                ids = unpack(b["bits"], np.frombuffer(b["checkpoints"], dtype="<i8"), b["n"], table).astype("<u4")
                ends = np.cumsum(b["sizes"])
                starts = ends - b["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(row, 1).flatten(), pa.array(starts + b["start"] + before[b["part"]]),
                     pa.array(b["sizes"], pa.int64()),
                     pa.array([ids[a:e].tobytes() for a, e in zip(starts, ends, strict=True)], pa.binary())],
                    names=["id", "start", "n_tokens", "tokens"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"id {kind}, start bigint, n_tokens bigint, tokens binary")


def digests(decoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32): each document's place and the crc32 of its ids."""
    return decoded.select(F.col("id").alias(id_column), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
