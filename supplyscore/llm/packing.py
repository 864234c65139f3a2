"""Pack documents into as few token sequences as possible by bin completion.

Documents longer than a sequence are cut into full pieces and a rest. Only the
number of pieces of each length matters for a plan, and there are at most as
many lengths as a sequence has tokens; so the plan is made from that small
table, whatever the number of documents, and each piece then looks up its
place by its length and its number among pieces of that length.

The plan fills one kind of sequence after the other. The longest piece left
opens it, and a branch-and-bound search completes it: fillings are enumerated
longest piece first, the best-fit filling is the first incumbent, a branch is
cut when it can't leave less waste than the incumbent, and a piece is never
placed where a longer one in stock would fit in its stead (such a filling is
dominated). The filling is then repeated as often as the stock allows.

Sequences filled one by one may end with more of them than needed. If the plan
is above the lower bound, its last sequences are reopened, more and more of
them, and searched as a whole: a filling that leads nowhere is taken back. The
plan is the best possible when all sequences were reopened and the search came
to its end. Packing is a hard problem, so a search also ends after
``SEARCH_STEPS``; the plan found by then stands.

Documents may come in an order that training should keep, such as a mixture of
sources. Pieces of a length are then taken in that order, and each sequence
stands where its first and longest piece does.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscore.llm.text import small_batches
from supplyscore.llm.tokens import Encoder, read_definition
from supplyscore.operators.ordering import with_position
from supplyscore.session import pin

SEQUENCE_TOKENS = 2048
#: Branches of one search; beyond them the incumbent stands.
MOST_BRANCHES = 2000
#: Fillings tried in one search across sequences, and how many sequences are reopened at most.
SEARCH_STEPS, MOST_REOPENED = 50_000, 128


def complete(first: int, stock: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """The pieces that go with ``first`` and leave the least of ``room`` unused.

    ``stock`` counts the pieces left of each length and ``lengths`` holds those
    in stock in ascending order. Of equal waste, fillings with longer pieces
    win: short ones are more useful later.
    """
    best: list[int] = []
    least, branches = room, 0
    # Tokens of all pieces shorter than each length, and of all pieces.
    below = list(accumulate((length * stock[length] for length in lengths), initial=0))

    def extend(chosen: list[int], left: int, end: int) -> None:
        """Add pieces of the first ``end`` lengths: a call for each length, as a filling may hold many equal pieces."""
        nonlocal best, least, branches
        if left < least:
            best, least = chosen, left
        at = bisect_right(lengths, left, 0, end) - 1
        # What is left can't get below this waste with all pieces up to this length.
        while at >= 0 and left - below[at + 1] < least:
            length = lengths[at]
            for n in range(min(stock[length] - (length == first), left // length), 0, -1):
                if not least or branches >= MOST_BRANCHES:
                    return
                if left - n * length - below[at] >= least:
                    break
                branches += 1
                extend([*chosen, *[length] * n], left - n * length, at)
            at -= 1

    extend([], room, len(lengths))
    return best


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Fillings and how many sequences take each, for ``counts`` pieces by length."""
    stock = {length: n for length, n in counts.items() if n}
    lengths = sorted(stock)
    plan = []
    while lengths:
        first = lengths[-1]
        filling = [first, *complete(first, stock, lengths, size - first)]
        used = {length: filling.count(length) for length in filling}
        times = min(stock[length] // n for length, n in used.items())
        plan.append((filling, times))
        for length, n in used.items():
            stock[length] -= n * times
            if not stock[length]:
                del stock[length]
                lengths.remove(length)
    return plan


def least_sequences(stock: dict[int, int], size: int) -> int:
    """A number of sequences that no packing of ``stock`` can go below.

    Pieces longer than half a sequence never share one. Shorter ones, down to
    any given length, can only use the room beside those that leave so much.
    """
    bound = -(-sum(length * n for length, n in stock.items()) // size)
    large = [(length, n) for length, n in stock.items() if 2 * length > size]
    alone = sum(n for _, n in large)
    small = 0
    for shortest in sorted((length for length in stock if 2 * length <= size), reverse=True):
        small += shortest * stock[shortest]
        beside = sum((size - length) * n for length, n in large if length <= size - shortest)
        bound = max(bound, alone - (beside - small) // size)
    return max(bound, alone)


def _undominated(first: int, stock: dict[int, int], size: int, waste: int) -> Iterator[dict[int, int]]:
    """Fillings with ``first`` that leave at most ``waste``, fuller use of long pieces first.

    A filling is left out if a longer piece in stock fits in the place of one of
    its own, or in the room left: the better one leads to as few sequences.
    """
    lengths = sorted(stock)
    free = {length: n - (length == first) for length, n in stock.items()}
    below = list(accumulate((length * free[length] for length in lengths), initial=0))

    def extend(chosen: dict[int, int], left: int, end: int) -> Iterator[dict[int, int]]:
        if left <= waste:
            spare = [length for length in lengths if free[length] > chosen.get(length, 0)]
            if not any(bisect_right(spare, own + left) > bisect_right(spare, own) for own in (0, *chosen)):
                yield chosen
        for at in range(bisect_right(lengths, left, 0, end) - 1, -1, -1):
            if left - below[at + 1] > waste:
                return
            length = lengths[at]
            for n in range(min(free[length], left // length), 0, -1):
                if left - n * length - below[at] > waste:
                    break
                yield from extend({**chosen, length: n}, left - n * length, at)

    for chosen in extend({}, size - first, len(lengths)):
        yield {**chosen, first: chosen.get(first, 0) + 1}


def pack_into(stock: dict[int, int], size: int, most: int) -> tuple[list[dict[int, int]] | None, bool]:
    """Fillings of at most ``most`` sequences for all of ``stock``, if found, and whether the search came to its end."""
    steps, failed = 0, set()

    def search(stock: dict[int, int], most: int) -> list[dict[int, int]] | None:
        nonlocal steps
        if not stock:
            return []
        state = (most, *sorted(stock.items()))
        if state in failed or least_sequences(stock, size) > most:
            return None
        waste = most * size - sum(length * n for length, n in stock.items())
        for filling in _undominated(max(stock), stock, size, waste):
            steps += 1
            if steps > SEARCH_STEPS:
                return None
            rest = search({length: left for length, n in stock.items() if (left := n - filling.get(length, 0))}, most - 1)
            if rest is not None:
                return [filling, *rest]
        failed.add(state)
        return None

    found = search(stock, most)
    return found, steps <= SEARCH_STEPS


def best_plan(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """``plan_sequences``, with its last sequences packed anew as long as that saves one."""
    plan = plan_sequences(counts, size)
    least = least_sequences({length: n for length, n in counts.items() if n}, size)
    reopened = 2
    while (sequences := sum(times for _, times in plan)) > least:
        reopened = min(reopened, sequences)
        kept, stock, left = list(plan), Counter(), reopened
        while left:
            filling, times = kept.pop()
            taken = min(times, left)
            left -= taken
            for length in filling:
                stock[length] += taken
            if times > taken:
                kept.append((filling, times - taken))
        found, ended = pack_into(dict(stock), size, reopened - 1)
        if found is not None:
            plan = kept + [([length for length in sorted(filling, reverse=True) for _ in range(filling[length])], 1) for filling in found]
        elif not ended or reopened in (sequences, MOST_REOPENED):
            break
        else:
            reopened = min(2 * reopened, MOST_REOPENED)
    return plan


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Where pieces go: for each run of pieces of one length, a column with a
    key of length and first number, that number, pieces in each sequence, first
    sequence and offset; in ascending order of the keys."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in plan:
        for length in dict.fromkeys(filling):
            n, number = filling.count(length), taken.get(length, 0)
            rows.append(((length << 40) + number, number, n, sequence, sum(x for x in filling if x > length)))
            taken[length] = number + n * times
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for each piece.

    A document's tokens are its ids and an end id; null counts as an empty
    text, which holds the end id alone. ``start`` counts the document's ids
    before the piece, and ``ids_crc32`` is the CRC-32 of the piece's ids as
    little-endian unsigned 32-bit integers. Within a sequence, pieces lie
    without gaps from offset 0. Every row is packed, also one that repeats an
    id or has none. Other columns are ignored. With ``order_by``, columns of
    ``docs`` that order its rows, sequences are numbered in that order.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(definition.value).encode
        for batch in small_batches(batches, 1):
            rows, pieces = [], []
            for row, value in enumerate(batch.column(1).to_pylist()):
                ids = encode(value)
                for piece, begin in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[begin : begin + 4 * size]
                    rows.append(row)
                    pieces.append((piece, begin // 4, len(own) // 4, zlib.crc32(own)))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:]),
                    *(batch.column(name).take(pa.array(rows, pa.int64())) for name in places_in_order),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", *places_in_order],
            )

    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    places_in_order = [f"order_{i}" for i in range(len(order_by))]
    narrow = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *(F.col(c).alias(n) for c, n in zip(order_by, places_in_order))
    )
    ordering = "".join(f", {n} {narrow.schema[n].dataType.simpleString()}" for n in places_in_order)
    pieces = narrow.mapInArrow(cut, schema + ordering)
    if order_by:  # Texts are encoded before the sort, which reads its input twice.
        pieces = pin(pieces).orderBy(*places_in_order, "piece").drop(*places_in_order)
    pieces = pin(pieces.withColumn("row", F.monotonically_increasing_id()))

    # Number the pieces of each length: within a partition, after those of earlier ones.
    pieces = pieces.withColumn("part", F.shiftright("row", 33))
    counts = pin(pieces.groupBy("length", "part").agg(F.count("row").alias("n")))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(best_plan(by_length, size))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    numbered = pieces.withColumn("own", own).join(before, ["length", "part"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers, each, sequences, offsets = places
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            at = np.searchsorted(keys, (length << 40) + number, "right") - 1
            turn = number - numbers[at]
            yield (
                batch.drop_columns(["number"])
                .append_column("sequence_id", pa.array(sequences[at] + turn // each[at]))
                .append_column("offset", pa.array(offsets[at] + turn % each[at] * length))
            )

    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "row", (F.col("before") + F.col("own")).alias("number"))
    placed = numbered.mapInArrow(place, schema + ", row bigint, sequence_id bigint, offset bigint")
    if order_by:
        placed = pin(placed)
        firsts = with_position(placed.where("offset = 0").select("sequence_id", "row"), ["row"])
        placed = placed.join(firsts.select("sequence_id", "position"), "sequence_id").withColumn("sequence_id", F.col("position") - 1)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
