"""Frequent phrases of adjacent words that occur together more often than apart.

Texts are gathered into shards of a few million words. Each shard stores an FM-index
over its word numbers: the Burrows-Wheeler transform (BWT) of all its words, whose
rows are sorted by the next few words. The rows that begin with a phrase are an interval; its
length is the phrase's count. Extending an interval by a word to the left follows the
BWT, and its parts one word deeper are its extensions to the right. Counts are summed over
shards at three depths: words, pairs, longer phrases. Between them every shard learns
which of its words and pairs are frequent, and extends no others, since a phrase is never more
frequent than its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm import words
from hazecast.llm.shared import looked_up, stored

#: words in the longest phrase
DEPTH = 5
#: bytes a word number takes in a phrase
_WIDE = 8
#: bytes of text whose words are found at once
_SCANNED = 1 << 20
_BREAKS = b".,;:!?\x0b\x0c\r"
_LOWER = bytes.maketrans(_BREAKS + bytes(range(65, 91)), b"\n" * len(_BREAKS) + bytes(range(97, 123)))
_SHARD = "shard long, id int, lang string, word string, n long, bwt binary"


def _parts(text: bytes, limit: int) -> Iterator[bytes]:
    """``text`` cut at line feeds into parts of about ``limit`` bytes; a longer line stays whole."""
    begin = 0
    while len(text) - begin > limit:
        cut = text.find(b"\n", begin + limit)
        if cut < 0:
            break
        yield text[begin:cut]
        begin = cut + 1
    yield text[begin:] if begin else text


class _Shard:
    """Words of some texts as numbers from 1, with 0 between pieces."""

    def __init__(self) -> None:
        self.known: dict[int, int] = {}
        self.words: list[tuple[str, str]] = []
        self.runs: list[np.ndarray] = []
        self.size = 0

    def add(self, texts: list[bytes], langs: list[str]) -> None:
        found = words.scan(texts)
        if not len(found.hash):
            return
        salt = np.array([_salt(lang) for lang in langs], np.uint64)
        key, first, code = np.unique(words.mixed_bits(found.hash ^ salt[found.text]), return_index=True, return_inverse=True)
        number = np.empty(len(key), np.int32)
        for k, (value, at) in enumerate(zip(key.tolist(), first.tolist(), strict=True)):
            known = self.known.get(value)
            if known is None:
                known = self.known[value] = len(self.words) + 1
                self.words.append((langs[found.text[at]], found.data[found.start[at] : found.stop[at]].tobytes().decode()))
            number[k] = known
        lines = np.cumsum(found.data == 10)[found.start]
        ids = number[code]
        gaps = np.flatnonzero(np.diff(lines)) + 1
        self.runs.append(np.append(np.insert(ids, gaps, 0), np.int32(0)))
        self.size += len(self.runs[-1])

    def rows(self, shard: int) -> pa.RecordBatch:
        """The index as one row, then a row per word with its count."""
        text = np.concatenate(self.runs)
        self.runs, self.known = [], {}  # room for sorting
        bwt = text[_sorted_rows(text) - 1]
        n = np.bincount(text, minlength=len(self.words) + 1)[1:]
        lang, word = zip(*self.words, strict=True)
        size = len(n) + 1
        columns = [np.full(size, shard), np.arange(size, dtype=np.int32), [None, *lang], [None, *word], [None, *n.tolist()], [_squeezed(bwt), *[None] * len(n)]]
        types = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["shard", "id", "lang", "word", "n", "bwt"])


def _salt(lang: str) -> int:
    """A hash that keeps the words of one language apart from those of others."""
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())


def _squeezed(numbers: np.ndarray) -> bytes:
    """``numbers`` (32 bits each) compressed, equal bytes of all side by side."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _restored(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * size, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def _ranks(key: np.ndarray) -> np.ndarray:
    return np.unique(key, return_inverse=True)[1]


def _sorted_rows(text: np.ndarray) -> np.ndarray:
    """Positions of ``text``, which ends in 0, sorted by the ``DEPTH`` words that start there."""
    one = text.astype(np.int64)
    two = _ranks(one * (one.max() + 1) + np.roll(one, -1))
    four = _ranks(two * (two.max() + 1) + np.roll(two, -2))
    return np.argsort(four * (one.max() + 1) + np.roll(one, -4), kind="stable")


def _indexed(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, k = _Shard(), 0
        name = TaskContext.get().partitionId() << 32
        texts, langs, size = [], [], 0
        for text, lang in ((t.as_py(), x.as_py()) for batch in batches for t, x in zip(batch["text"], batch["lang"], strict=True)):
            for part in _parts(text.encode().translate(_LOWER), _SCANNED):
                texts.append(part)
                langs.append(lang)
                size += len(part)
                if size >= _SCANNED:
                    shard.add(texts, langs)
                    texts, langs, size = [], [], 0
                if shard.size >= limit:
                    yield shard.rows(name + k)
                    shard, k = _Shard(), k + 1
        if texts:
            shard.add(texts, langs)
        if shard.size:
            yield shard.rows(name + k)

    return index


def _extended(index: pa.Table, frequent: pa.Table) -> pa.Table:
    """Phrases of a shard that are one step deeper than the ``frequent`` ones, with counts.

    ``frequent`` holds the global numbers of its frequent words. With those alone, the
    result is all pairs of such words; with frequent pairs as well, all longer phrases of such pairs.
    """
    shard, out = index["shard"], []
    is_word = frequent["id"].is_valid().to_numpy()
    if index.num_rows and is_word.any():
        bwt = _restored(index["bwt"][0].as_py())
        head = np.repeat(np.arange(bwt.max() + 1, dtype=np.int32), np.bincount(bwt))
        # A row's phrase without its first word begins at row `rest`: the k-th row of a word follows its k-th place in the BWT.
        rest = np.argsort(bwt, kind="stable").astype(np.int32)
        words_, pairs = frequent.filter(pa.array(is_word)), frequent.filter(pa.array(~is_word))
        number = np.zeros(bwt.max() + 1, np.uint64)
        number[words_["id"].to_numpy()] = _numbers(words_["phrase"], 1)[:, 0]
        open_ = number[head] > 0
        open_ = linked = open_ & open_[rest]
        new_head = np.append(True, head[1:] != head[:-1])
        interval, depth = head, 1
        while depth < (DEPTH if pairs.num_rows else 2):
            depth += 1
            # Extend every interval to the left by each word before it.
            inner = interval[rest]
            edge = new_head | np.append(True, inner[1:] != inner[:-1])
            interval = np.cumsum(edge, dtype=np.int32)
            start = np.flatnonzero(edge)
            size = np.diff(start, append=len(edge))
            if depth > 2:
                open_ = linked & open_[rest]
            keep = open_[start]
            row, phrase = start[keep], []
            for _ in range(depth):
                phrase.append(head[row])
                row = rest[row]
            phrase = np.column_stack(phrase)
            if depth == 2 and pairs.num_rows:
                order = np.argsort(number)
                known = order[np.searchsorted(number, _numbers(pairs["phrase"], 2), sorter=order)]
                keep[keep] = np.isin(phrase @ [len(number), 1], known @ [len(number), 1])
                open_ = linked = keep[interval - 1]
            else:
                out.append(_counted(shard[0].as_py(), number[phrase], size[keep]))
    return pa.concat_tables(out) if out else _counted(0, np.zeros((0, 1), np.uint64), np.zeros(0, np.int64))


def _numbers(phrases: pa.ChunkedArray, depth: int) -> np.ndarray:
    return np.frombuffer(b"".join(phrases.to_pylist()), ">u8").reshape(-1, depth).astype(np.uint64)


def _counted(shard: int, phrase: np.ndarray, n: np.ndarray) -> pa.Table:
    rows, depth = phrase.shape
    data = pa.py_buffer(phrase.astype(">u8").tobytes())
    ends = pa.py_buffer((np.arange(rows + 1, dtype=np.int32) * (_WIDE * depth)).tobytes())
    binary = pa.Array.from_buffers(pa.binary(), rows, [None, ends, data])
    return pa.table({"shard": pa.array(np.full(rows, shard)), "phrase": binary, "n": pa.array(n.astype(np.int64))})


def frequent_phrases(docs: DataFrame, least: int = 100, shard_words: int = 1_000_000) -> DataFrame:
    """Phrases of 1 to 5 words that occur at least ``least`` times in texts of one language.

    Returns phrase (8 bytes per word, so parts of a phrase are parts of the value), n, and for single
    words lang and word, else null. A row with a null phrase holds the number of all words of a lang.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    shards = stored(texts.mapInArrow(_indexed(shard_words), _SHARD), "phrase_indexes")
    index = shards.where("bwt IS NOT NULL").select("shard", "bwt")
    local = shards.where("word IS NOT NULL").select("shard", "id", "lang", "word", "n")
    # Summing over a window keeps which shards hold a word or pair; each has one row a shard.
    same = Window.partitionBy("lang", "word")
    words_ = local.withColumn("n", F.sum("n").over(same)).where(F.col("n") >= least)
    words_ = words_.withColumn("number", F.monotonically_increasing_id() + 1).withColumn("number", F.min("number").over(same))
    words_ = stored(words_.withColumn("phrase", F.unhex(F.lpad(F.hex("number"), 2 * _WIDE, "0"))).drop("number"), "frequent_words")
    numbered = words_.groupBy("phrase").agg(*[F.first(c).alias(c) for c in ("lang", "word", "n")])

    def deeper(frequent: DataFrame) -> DataFrame:
        found = index.groupBy("shard").cogroup(frequent.withColumn("shard", F.col("shard").alias("shard")).groupBy("shard"))
        return found.applyInArrow(_extended, "shard long, phrase binary, n long")

    words_ = words_.select("shard", "id", "phrase")
    pairs = deeper(words_).withColumn("n", F.sum("n").over(Window.partitionBy("phrase"))).where(F.col("n") >= least)
    pairs = stored(pairs, "frequent_pairs")
    known = pairs.select("shard", F.lit(None).cast("int").alias("id"), "phrase")
    longer = deeper(words_.unionByName(known)).groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    phrases = pairs.groupBy("phrase").agg(F.first("n").alias("n")).unionByName(longer)
    total = local.groupBy("lang").agg(F.sum("n").alias("n"))
    return numbered.unionByName(phrases, True).unionByName(total, True)


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, inside: int = 100, shard_words: int = 1_000_000) -> DataFrame:
    """The ``most`` tightest phrases of each language in ``docs`` (text, lang).

    A-Z count as a-z. Texts are cut at ``.,;:!?`` and line ends into pieces, and these at blanks and tabs
    into words. Phrases are 2 to 5 words of one piece that occur ``least`` times or more. A cut after k
    words scores floor(1000 * a * n / (l * r)), from the counts of the phrase, all words and both parts; the
    lowest cut counts (the first of equal ones). A phrase is left out if a longer one that
    holds it occurs at least ``inside`` percent as often. Null texts are empty, a null lang is ``und``;
    repeated rows count again, other columns are ignored, no rows give none.

    Returns lang, rank (by score and a, descending, then phrase), phrase, a, l, r, n and score.
    """
    table = stored(frequent_phrases(docs, least, shard_words), "phrases")
    counts = table.where("phrase IS NOT NULL")
    size = F.floor(F.octet_length("phrase") / _WIDE).cast("int")
    phrases = counts.select("phrase", F.col("n").alias("a"), size.alias("size")).where("size > 1")
    # A longer phrase counts at most as often as any phrase between it and a part, so one more word is enough to look at.
    wider = phrases.where("size > 2").select(
        "a", F.explode(F.array(F.expr(f"substring(phrase, 1, {_WIDE} * (size - 1))"), F.expr(f"substring(phrase, {_WIDE + 1})"))).alias("phrase")
    )
    wider = wider.groupBy("phrase").agg(F.max("a").alias("wider"))
    phrases = phrases.join(wider, "phrase", "left").where(F.coalesce(100 * F.col("wider") < inside * F.col("a"), F.lit(True))).drop("wider")

    # All that a phrase needs to know of its parts: both sides of each cut, and its words.
    parts = F.expr(f"""
        filter(flatten(transform(sequence(0, size - 1), s -> transform(sequence(1, size - s), m ->
            struct(s, m, substring(phrase, {_WIDE} * s + 1, {_WIDE} * m) AS part)))),
            x -> x.m < size AND (x.s = 0 OR x.s + x.m = size OR x.m = 1))""")
    parts = stored(phrases.select(F.col("phrase").alias("whole"), "a", "size", F.inline(parts)), "phrase_parts")
    known = looked_up(parts, counts.withColumnRenamed("phrase", "part"), ["part"])
    spelled = known.groupBy("whole", "a", "size").agg(
        F.max("lang").alias("lang"),
        F.map_from_entries(F.collect_list(F.struct(F.col("s") * 8 + F.col("m"), F.col("n").cast("decimal(19,0)")))).alias("count"),
        F.sort_array(F.collect_list(F.when(F.col("m") == 1, F.struct("s", "word")))).alias("words"),
    )
    total = table.where("phrase IS NULL").select("lang", F.col("n").alias("total"))
    scored = spelled.join(total, "lang").withColumn("cut", F.expr("""
        array_min(transform(sequence(1, size - 1), k -> struct(
            (CAST(1000 * a AS DECIMAL(19,0)) * CAST(total AS DECIMAL(19,0))) div (count[k] * count[8 * k + size - k]) AS score,
            k, CAST(count[k] AS BIGINT) AS l, CAST(count[8 * k + size - k] AS BIGINT) AS r)))"""))
    scored = scored.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    # First the best of each of some groups of a language, then the best of those.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    dealt = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)))
    ranked = dealt.where(F.col("rank") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return ranked.where(F.col("rank") <= most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
