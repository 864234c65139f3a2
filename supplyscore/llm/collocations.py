"""Phrases whose words stand together more often than chance explains.

Frequent phrases hold only frequent words and frequent pairs of words. Both are
counted first, in a fixed number of hash buckets. Then each place where a
frequent pair begins sends the words from there on to a task chosen by that pair.
So all suffixes with the same two leading words meet, and the task counts their
phrases by multikey quicksort: suffixes are split into those with a smaller, an
equal and a greater word than a pivot's, those with equal words go on with the
next word, and their number is the count of the phrase. A part with too few
suffixes holds no frequent phrase and is given up.

Suffixes of a pair that leads very many are dealt by three leading words, and
those of three such words evenly. A phrase that is shorter than what its suffixes
are dealt by is never given up, as several tasks have a share of its count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.llm.text import LOWER, Texts, Words, mix, slices, words
from supplyscore.session import pin

LEAST_COUNT, LONGEST, TOP = 100, 5, 2000

#: Bits of a bucket number: a bit for each, 8 MB in all, tells tasks which are frequent.
BUCKET_BITS = 26

#: Suffixes of a bucket from which it is spread over tasks.
SPREAD_FROM = 20_000

#: Bytes of text, and suffixes, that a task handles at once.
SLICE, BLOCK = 2 << 20, 250_000

#: Phrases of a block that a task writes out at once.
SAID = 20_000

_CLEAN = LOWER.copy()
_CLEAN[list(b".,;:!?\n\x0b\x0c\r")] = ord("\n")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, Texts, Words, np.ndarray]]:
    """For slices of rows ``(lang, text)``: languages, the row of each word, texts
    with line feeds between pieces, their words, and hashes of each word and the
    next one of its piece (0 if it is the last). Hashes differ by language."""
    for batch in batches:
        for texts in slices(batch.column("text"), SLICE):
            texts = Texts(texts.first_row, _CLEAN[texts.data], texts.offsets)
            langs = batch.column("lang").slice(texts.first_row, len(texts)).dictionary_encode()
            salts = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "big") for x in langs.dictionary.to_pylist()]
            found = words(texts, fold_case=False)
            row = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
            # Not needed here, and larger than all the rest of a slice that is being worked on.
            found.totals = np.zeros(0, np.uint64)
            found.hashes = mix(found.hashes ^ np.array(salts, np.uint64)[langs.indices.to_numpy()][row])
            piece = np.searchsorted(np.flatnonzero(texts.data == ord("\n")), found.starts)
            pairs = np.zeros(len(row), np.uint64)
            joined = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
            pairs[:-1] = np.where(joined, mix(found.hashes[:-1] * np.uint64(3) + found.hashes[1:]) | np.uint64(1), 0)
            yield langs, row, texts, found, pairs


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts and buckets, and with an empty phrase the number of all words of each language."""
    for langs, row, texts, found, _ in _places(batches):
        _, first, count = np.unique(found.hashes, return_index=True, return_counts=True)
        data = texts.data.tobytes()
        said = [data[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())]
        total = np.bincount(langs.indices.to_numpy()[row], minlength=len(langs.dictionary))
        which = pa.concat_arrays([langs.indices.take(pa.array(row[first])), pa.array(np.arange(len(total)), pa.int32())])
        phrases = pa.array(said + [b""] * len(total), pa.binary()).cast(pa.string())
        bucket = np.append(_bucket(found.hashes[first]), np.zeros(len(total), np.int64))
        columns = [langs.dictionary.take(which), phrases, pa.array(np.concatenate([count, total])), pa.array(bucket)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f", "bucket"])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _count_buckets(hashes: np.ndarray) -> pa.RecordBatch:
    bucket, count = np.unique(_bucket(hashes), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(count)], ["bucket", "f"])


def _bits(buckets: DataFrame) -> np.ndarray:
    """The set of ``bucket`` as a bit for each possible one, whatever their number."""
    # Spark's bitmaps begin with the value 1, and so do the numbers of their parts.
    value = F.col("bucket") + 1
    parts = buckets.groupBy(F.bitmap_bucket_number(value)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)))
    bits = np.zeros((1 << BUCKET_BITS) // 8, np.uint8)
    for part, part_bits in parts.collect():
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(part_bits, np.uint8)
    return bits


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    buckets = _bucket(hashes)
    return (bits[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1).astype(bool)


def _frequent_pairs(found: Words, pairs: np.ndarray, words_bits: np.ndarray, pairs_bits: np.ndarray | None = None) -> np.ndarray:
    """Whether each word and the next one of its piece are frequent, and their pair if asked for."""
    frequent = _has(words_bits, found.hashes)
    frequent[:-1] &= frequent[1:]
    frequent &= pairs > 0
    return frequent if pairs_bits is None else frequent & _has(pairs_bits, pairs)


def _triples(found: Words, pairs: np.ndarray) -> np.ndarray:
    """Hashes of each word and the next two of its piece; 0 without them."""
    triples = np.zeros(len(pairs), np.uint64)
    whole = (pairs[:-2] > 0) & (pairs[1:-1] > 0)
    triples[:-2] = np.where(whole, mix(pairs[:-2] * np.uint64(3) + found.hashes[2:]) | np.uint64(1), 0)
    return triples


def count_phrases(keys: np.ndarray, weights: np.ndarray, parts: np.ndarray, dealt_by: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the beginnings of suffixes by multikey quicksort.

    ``keys`` has a row for each suffix, with a number for each word and 0 after
    its end. ``parts`` are ascending numbers of groups that share no phrase of
    ``dealt_by`` words or more; such phrases are only returned if frequent.
    Returns, for each phrase, a suffix that begins with it, its words and its count.
    """
    at, depth = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    found = []
    while len(at):
        new = np.ones(len(at), bool)
        new[1:] = parts[1:] != parts[:-1]
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(at))
        part = np.cumsum(new) - 1
        word = keys[at, depth]
        pivot = word[(begins + ends) // 2][part]
        parts = 3 * part + (word >= pivot) + (word > pivot)
        order = np.argsort(parts, kind="stable")
        at, depth, parts, equal, ended = at[order], depth[order], parts[order], (word == pivot)[order], (word == 0)[order]

        begins = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
        size = np.add.reduceat(weights[at], begins)
        complete = depth[begins] + 1 >= dealt_by[at[begins]]
        going_on = (size >= np.where(complete, LEAST_COUNT, 1)) & ~(equal & ended)[begins]
        depth += equal
        counted = begins[going_on & equal[begins]]
        found.append((at[counted], depth[counted], size[going_on & equal[begins]]))
        kept = np.repeat(going_on, np.diff(np.append(begins, len(at)))) & (depth < keys.shape[1])
        at, depth, parts = at[kept], depth[kept], parts[kept]
    return tuple(np.concatenate(columns) for columns in zip(*found)) if found else (at, at, at)


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the phrases of suffixes that come sorted by route."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK:
            block = pa.concat_batches(held)
            route = block.column("route").to_numpy()
            # The last route may go on. One that fills a block has suffixes that are dealt evenly.
            cut = len(route) - np.argmax(route[::-1] != route[-1])
            yield from _phrases(block.slice(0, cut))
            held = [block.slice(cut)]
    if held:
        yield from _phrases(pa.concat_batches(held))


def _phrases(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows, keys = 0, np.zeros((block.num_rows, LONGEST), np.uint64)
    ends = np.zeros((block.num_rows, LONGEST), np.int64)
    for texts in slices(block.column("suffix")):
        found = words(texts, fold_case=False)
        row = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
        place = np.arange(len(row)) - found.bounds[row]
        keys[rows + row, place] = found.hashes | np.uint64(1)
        ends[rows + row, place] = found.ends - texts.offsets[row]
        rows += len(texts)
    route = block.column("route").to_numpy()
    parts = np.cumsum(np.append(False, route[1:] != route[:-1]))
    at, depth, count = count_phrases(keys, block.column("f").to_numpy(), parts, block.column("dealt_by").to_numpy())
    long = depth > 1
    at, end, count = at[long], ends[at[long], depth[long] - 1], count[long]
    # A block has several times as many phrases as suffixes if these are dealt out by many words.
    for i in range(0, len(at), SAID):
        rows = pa.array(at[i : i + SAID])
        said = block.column("suffix").take(rows).cast(pa.binary()).to_pylist()
        phrases = pa.array([text[:to] for text, to in zip(said, end[i : i + SAID].tolist())], pa.binary()).cast(pa.string())
        columns = [block.column("lang").take(rows), phrases, pa.array(count[i : i + SAID])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f"])


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """Return ``(lang, phrase, f)`` for all phrases of 1 to 5 words that stand at least
    100 times within pieces of ``(lang, text)``, and with an empty phrase the number of
    all words of each language."""
    context = docs.sparkSession.sparkContext
    schema = "lang string, phrase string, f bigint"
    single = docs.mapInArrow(_count_words, f"{schema}, bucket bigint").groupBy("lang", "phrase").agg(
        F.sum("f").alias("f"), F.min("bucket").alias("bucket")
    )
    single = pin(single.where((F.col("f") >= LEAST_COUNT) | (F.col("phrase") == "")))
    frequent_words = context.broadcast(_bits(single.where("phrase <> ''")))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, found, pairs in _places(batches):
            yield _count_buckets(pairs[_frequent_pairs(found, pairs, frequent_words.value)])

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, found, pairs in _places(batches):
            frequent = _frequent_pairs(found, pairs, frequent_words.value, frequent_pairs.value)
            yield _count_buckets(_triples(found, pairs)[:-1][frequent[:-1] & frequent[1:]])

    def summed(count: Callable, least: int) -> DataFrame:
        counted = docs.mapInArrow(count, "bucket bigint, f bigint")
        return counted.groupBy("bucket").agg(F.sum("f").alias("f")).where(F.col("f") >= least)

    buckets = pin(summed(count_pairs, LEAST_COUNT))
    frequent_pairs = context.broadcast(_bits(buckets))
    spread_pairs = context.broadcast(_bits(buckets.where(F.col("f") >= SPREAD_FROM)))
    spread_triples = context.broadcast(_bits(summed(count_triples, SPREAD_FROM)))

    def send_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, row, texts, found, pairs in _places(batches):
            joined = np.append(_frequent_pairs(found, pairs, frequent_words.value, frequent_pairs.value), np.zeros(LONGEST, bool))
            at = np.flatnonzero(joined)
            triples = _triples(found, pairs)
            spread = _has(spread_pairs.value, pairs)
            dealt_by = np.where(spread, np.where(_has(spread_triples.value, triples) & (triples > 0), LONGEST + 1, 3), 2)
            # A phrase with an infrequent pair of words is infrequent.
            length, whole, going_on = np.ones(len(at), np.int64), found.hashes[at], np.ones(len(at), bool)
            for ahead in range(LONGEST - 1):
                going_on &= joined[at + ahead]
                length += going_on
                following = found.hashes[np.minimum(at + ahead + 1, len(row) - 1)]
                whole = np.where(going_on, mix(whole * np.uint64(3) + following), whole)
            _, first, count = np.unique(whole, return_index=True, return_counts=True)
            at, length, data = at[first], length[first], texts.data.tobytes()
            ranges = zip(found.starts[at].tolist(), found.ends[at + length - 1].tolist())
            said = pa.array([b" ".join(data[a:b].split()) for a, b in ranges], pa.binary()).cast(pa.string())
            lang = langs.dictionary.take(langs.indices.take(pa.array(row[at])))
            yield pa.RecordBatch.from_arrays([lang, said, pa.array(count), pa.array(dealt_by[at])], ["lang", "suffix", "f", "dealt_by"])

    suffixes = docs.mapInArrow(send_suffixes, "lang string, suffix string, f bigint, dealt_by bigint")
    route = F.xxhash64("lang", F.expr("substring_index(suffix, ' ', int(dealt_by))"))
    evenly = F.when(F.col("dealt_by") > LONGEST, F.spark_partition_id()).otherwise(0)
    routed = suffixes.repartition(route, evenly).withColumn("route", route).sortWithinPartitions("route")
    several = routed.mapInArrow(_sort_suffixes, schema).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return single.drop("bucket").union(several.where(F.col("f") >= LEAST_COUNT))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Return each language's 2000 best phrases: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``A``-``Z`` count as lower case; ``.,;:!?`` and line breaks end a piece, and
    spaces and tabs a word. A phrase has 2 to 5 words of one piece and stands
    ``a`` >= 100 times in the texts of its language, which have ``n`` words. Cut
    in two, its parts stand ``l`` and ``r`` times, and the cut scores
    floor(1000 * a * n / (l * r)); the lowest-scoring cut counts, of equal ones
    the first. A phrase that only stands within one longer frequent phrase is left
    out. Null texts are empty, and a null language is ``und``. Ties go to the more
    frequent and then the smaller phrase. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = pin(frequent_phrases(texts))
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " ", -1)).withColumn("size", F.size("words"))
    several = phrases.where("size > 1").withColumnRenamed("f", "a")

    shorter = several.where("size > 2").select(
        "lang", "a", F.explode(F.expr("""
            flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))
        """)).alias("phrase"),
    )
    within = shorter.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    candidates = several.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = candidates.select("lang", "phrase", "a", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size), ' ')").alias("rest"),
    )
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a AS decimal(16)) * cast(n AS decimal(16))) div (cast(l AS decimal(16)) * cast(r AS decimal(16)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # A language's best are among the best of its parts.
    best_first = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.xxhash64("phrase") % 64).orderBy(*best_first)
    ahead = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= TOP)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("long"))
    return ranked.where(F.col("rank") <= TOP).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
