"""Removal of lines that occur more than once in a corpus, also with small edits.

Lines are compared in lower case, with digits as zeros and single spaces.
Equal ones share a code. Of the others, similar ones have short sequences of
characters in common. Each line is marked with the smallest of its sequences by
several orders; lines with an equal mark are candidates if their fingerprints
(SimHash) differ in few bits. Their edit distance confirms them. One line of each
connected group stays: the first one, by document id and place.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.shingles import STEP, mix
from marquee.session import freed_shuffles, shared_dir

#: Characters from which on lines are also compared by similarity: no shorter ones are
#: 90 % alike without being equal.
LEAST = 10
#: Characters in a sequence, and the lengths of lines that it is for. Ranges
#: overlap so far that two lines of 90 % similarity have one in common.
WIDTHS = ((5, LEAST, 27), (8, 24, 67), (12, 60, 1 << 40))
#: Orders by which a line's smallest sequences are taken.
ORDERS = mix(np.arange(1, 21, dtype=np.uint64)) | np.uint64(1)
#: The last bits of a mark say where in the line its sequence begins.
PLACE = 16
#: Characters that are marked at a time.
STRETCH = 1 << 16
#: Fingerprints are signs of sums over sequences of so many characters, each with the
#: quarter of the line that it is in, counted in so many kinds. Of lines at 90 %
#: similarity over 99 in 100 differ in at most APART of 64 bits, of unrelated ones few do.
#: Short lines have few sequences and may differ in more, by a share of SHORT / length.
SIGNED, QUARTERS, KINDS, APART, SHORT = 3, 4, 256, 24, 10
SIGNS = np.random.default_rng(1).choice(np.array([-1, 1], np.float32), (KINDS, 64))
#: Up to FEW lines with an equal mark are paired one by one, as are up to MANY if few of
#: them may be alike. Others are dealt into parts of so many lines and characters; two
#: parts meet in a task.
FEW, MANY, PART_LINES, PART_LETTERS = 32, 200_000, 1000, 1_000_000
#: Bits of the table that tells which lines are candidates, as a power of two.
TABLE = 25
#: Lengths of short sequences that lines are counted by before their edit distance
#: is taken, and the kinds that each are counted in.
BAGS = ((1, 64), (3, 1024))
DIGIT = re.compile(r"[0-9]")


def compared(text: str | None) -> list[str]:
    """The lines of a text as they are compared."""
    return [" ".join(line.split()) for line in DIGIT.sub("0", (text or "").lower()).split("\n")]


def marks(lines: list[str]) -> np.ndarray:
    """One row for each line: its marks for every width and order, or zeros
    where the width isn't for lines of this length."""
    sizes = np.array([len(line) for line in lines], np.int64)
    out = np.zeros((len(lines), len(WIDTHS), len(ORDERS)), np.uint64)
    for k, (width, least, end) in enumerate(WIDTHS):
        rows = np.flatnonzero((sizes >= least) & (sizes < end))
        for part in np.split(rows, np.flatnonzero(np.diff(np.cumsum(sizes[rows]) // STRETCH)) + 1):
            if len(part):
                out[part, k] = _smallest("".join(lines[i] for i in part), sizes[part], width)
    return out.reshape(len(lines), len(WIDTHS) * len(ORDERS))


def _sequences(text: str, sizes: np.ndarray, width: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all sequences of a text, and in which of so many parts of its line each begins."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    count = len(letters) - width + 1
    codes = np.zeros(count, np.uint64)
    for k in range(width):
        codes = codes * STEP + letters[k : count + k]
    starts = np.cumsum(sizes) - sizes
    return codes, ((np.arange(len(letters)) - np.repeat(starts, sizes)) * np.repeat(places / sizes, sizes)).astype(np.uint64)[:count]


def fingerprints(lines: list[str]) -> np.ndarray:
    """64 bits for each line, of which few differ between similar lines."""
    sizes = np.array([len(line) for line in lines], np.int64)
    out = np.zeros(len(lines), np.uint64)
    for part in np.split(np.arange(len(lines)), np.flatnonzero(np.diff(np.cumsum(sizes) // STRETCH)) + 1):
        if len(part) and sizes[part].sum() >= SIGNED:
            codes, quarter = _sequences("".join(lines[i] for i in part), sizes[part], SIGNED, QUARTERS)
            codes = mix(codes * np.uint64(QUARTERS) + quarter)
            kind = np.repeat(np.arange(len(part)) * KINDS, sizes[part])[: len(codes)] + (codes % np.uint64(KINDS)).astype(np.int64)
            sums = np.bincount(kind, 1.0 - (codes >> np.uint64(62) & np.uint64(2)), len(part) * KINDS)
            bits = sums.astype(np.float32).reshape(-1, KINDS) @ SIGNS > 0
            out[part] = np.packbits(bits, axis=1).view(np.uint64)[:, 0]
    return out


def _smallest(text: str, sizes: np.ndarray, width: int) -> np.ndarray:
    codes, places = _sequences(text, sizes, width, 1 << PLACE)
    codes = mix(codes)
    starts = np.cumsum(sizes) - sizes
    # Every other range has the sequences that reach into the next line.
    ranges = np.stack([starts, starts + sizes - width + 1], axis=1).ravel()[:-1]
    high = np.uint64((1 << 64) - (1 << PLACE))
    return np.stack([np.minimum.reduceat(codes * order & high | places, ranges)[::2] for order in ORDERS], axis=1)


def codes_of(lines: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) for line in lines], np.uint64).view(np.int64)


def line_codes(documents: DataFrame, least: int) -> DataFrame:
    """(id, line, code) of every line of at least so many characters."""

    @F.arrow_udf("array<struct<line: int, code: bigint>>")
    def codes(texts: pa.Array) -> pa.Array:
        ends, places, lines = [0], [], []
        for text in texts:
            for place, line in enumerate(compared(text.as_py())):
                if len(line) >= least:
                    places.append(place)
                    lines.append(line)
            ends.append(len(places))
        rows = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(codes_of(lines))], ["line", "code"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return documents.select("id", F.explode(codes("text")).alias("l")).select("id", "l.*")


def line_marks(documents: DataFrame) -> DataFrame:
    """(mark, code, length, bits) for every mark of every line. Equal lines can come
    several times."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = list({line for text in batch.column("text") for line in compared(text.as_py()) if len(line) >= LEAST})
            marked = marks(lines)
            rows = np.nonzero(marked)
            sizes = np.array([len(line) for line in lines], np.int64)
            columns = marked[rows].view(np.int64), codes_of(lines)[rows[0]], sizes[rows[0]], fingerprints(lines).view(np.int64)[rows[0]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["mark", "code", "length", "bits"])

    return documents.select("text").mapInArrow(mark, "mark bigint, code bigint, length bigint, bits bigint")


def maybe_alike(one: np.ndarray, two: np.ndarray, similarity: float) -> np.ndarray:
    """Which columns (mark, code, length, bits) of lines with a sequence in common may be alike."""
    # Edits shift a sequence by no more than their share of the line.
    place = (1 << PLACE) - 1
    near = np.abs((one[0] & place) - (two[0] & place)) <= (1 - similarity) * (1 << PLACE) + 2
    near &= np.abs(one[2] - two[2]) <= (1 - similarity) * np.maximum(one[2], two[2]) + 1e-9
    apart = APART * (1 + SHORT / np.maximum(one[2], two[2])) * max(1.0, math.sqrt((1 - similarity) / 0.1))
    return near & (np.bitwise_count((one[3] ^ two[3]).view(np.uint64)) <= apart)


def few_pairs(rows: np.ndarray, similarity: float) -> np.ndarray | None:
    """Pairs of codes that may be alike in a large block, or none if they are many for its size."""
    place, found, count = rows[0] & ((1 << PLACE) - 1), [], 0
    ends = np.searchsorted(place, place + (1 - similarity) * (1 << PLACE) + 2, "right")
    for k, end in enumerate(ends):
        near = k + 1 + np.flatnonzero(maybe_alike(rows[:, k, None], rows[:, k + 1 : end], similarity))
        count += len(near)
        if count > FEW * len(rows[0]) / 2:
            return None
        found.append(np.stack([np.full(len(near), rows[1, k]), rows[1, near]]))
    return np.concatenate(found, axis=1)


def meetings(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """From (mark, code, length, bits) rows in order, (null, a, b) for lines that may be
    alike, and (block, code, length) for lines of large blocks where many may be."""

    def pairs(one: np.ndarray, two: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(one), pa.int64()), pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], ["block", "a", "b"])

    def whole(block: int, rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows[0]), block)), pa.array(rows[1]), pa.array(rows[2])], ["block", "a", "b"])

    # The last block may go on in the next batch; ``huge`` is one that is passed on as it comes.
    rest, held, huge = [], 0, None
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if not len(rows[0]):
                continue
            block = rows[0] >> PLACE
            end = np.searchsorted(block, block[-1])
            if rest and rest[0][0, 0] >> PLACE == block[-1] and held <= MANY:
                rest.append(rows)
                held += len(block)
                continue
            rest, rows = [rows[:, end:]], np.concatenate([*rest, rows[:, :end]], axis=1)
            held = len(block) - end
        elif rest:
            rows = np.concatenate(rest, axis=1)
        else:
            return
        rows = rows[:, (np.diff(rows[:2], prepend=rows[:2, :1] - 1) != 0).any(axis=0)]
        block = rows[0] >> PLACE
        starts = np.flatnonzero(np.diff(block, prepend=block[:1] - 1))
        sizes = np.diff(starts, append=len(block))
        for k in np.flatnonzero((sizes > FEW) | (block[starts] == huge)):
            own = rows[:, starts[k] : starts[k] + sizes[k]]
            huge = block[starts[k]] if len(own[0]) > MANY else huge
            found = None if block[starts[k]] == huge else few_pairs(own, similarity)
            yield whole(block[starts[k]], own) if found is None else pairs(*found)
        few = np.repeat((sizes > 1) & (sizes <= FEW) & (block[starts] != huge), sizes)
        block, rows = block[few], rows[:, few]
        for step in range(1, min(FEW, len(block))):
            a, b = slice(None, -step), slice(step, None)
            same = np.flatnonzero(block[a] == block[b])
            near = same[maybe_alike(rows[:, same], rows[:, same + step], similarity)]
            if len(near):
                yield pairs(rows[1, near], rows[1, near + step])


def chosen_lines(documents: DataFrame, codes: DataFrame) -> DataFrame:
    """(code, line) of the lines with these codes, as they are compared, and of some others.

    A table of bits, of the same size for every corpus, rules out most of the other
    lines before any text is moved."""
    word, bit = F.shiftrightunsigned("code", 64 - TABLE + 6), F.shiftrightunsigned("code", 64 - TABLE).bitwiseAND(F.lit(63)).cast("int")
    words = codes.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bit")).groupBy(
        "word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << TABLE - 6, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = list({line for text in batch.column("text") for line in compared(text.as_py()) if len(line) >= LEAST})
            own = codes_of(lines)
            place = own.view(np.uint64) >> np.uint64(64 - TABLE)
            found = np.flatnonzero(shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
            yield pa.RecordBatch.from_arrays([pa.array(own[found]), pa.array([lines[k] for k in found], pa.string())], ["code", "line"])

    return documents.select("text").mapInArrow(choose, "code bigint, line string").dropDuplicates(["code"])


def bags(letters: list[np.ndarray], width: int, kinds: int) -> np.ndarray:
    """How often sequences of ``width`` letters of each kind occur, a row for each line.

    An edit takes away as many sequences as they are long, at most, and adds as many.
    So lines that are further apart than twice that for each edit allowed can't be alike."""
    out = np.zeros((len(letters), kinds), np.int16)
    for k, line in enumerate(letters):
        codes = np.zeros(max(len(line) - width + 1, 0), np.uint64)
        for j in range(width):
            codes = codes * STEP + line[j : j + len(codes)]
        # Numbers that are cut off differ by less, never by more. So cut, their sum fits.
        out[k] = np.minimum(np.bincount((mix(codes) % np.uint64(kinds)).astype(np.int64), minlength=kinds), (1 << 15) // kinds - 1)
    return out


def close_by_counts(one: list[str], two: list[str], similarity: float) -> np.ndarray:
    """Which pairs of lines have so many short sequences in common that they can be
    alike, by the bound of :func:`bags`."""
    width, kinds = BAGS[-1]
    sizes = np.array([[len(line) for line in lines] for lines in (one, two)], np.int64)
    out = np.zeros(len(one), bool)
    for part in np.split(np.arange(len(one)), np.flatnonzero(np.diff(np.cumsum(sizes.sum(axis=0)) // STRETCH)) + 1):
        if len(part):
            own = sizes[:, part].ravel()
            codes, _ = _sequences("".join(lines[i] for lines in (one, two) for i in part), own, width, 1)
            # Sequences that reach into the next line don't count.
            left = np.repeat(np.cumsum(own), own)[: len(codes)] - np.arange(len(codes))
            signs = np.repeat(np.repeat([1.0, -1.0], len(part)), own)[: len(codes)] * (left >= width)
            kind = np.repeat(np.tile(np.arange(len(part)) * kinds, 2), own)[: len(codes)] + (mix(codes) % np.uint64(kinds)).astype(np.int64)
            apart = np.abs(np.bincount(kind, signs, len(part) * kinds)).reshape(-1, kinds).sum(axis=1)
            out[part] = apart <= 2 * width * ((1 - similarity) * sizes[:, part].max(axis=0) + 1e-9)
    return out


def within(one: np.ndarray, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which columns of ``others``, of the given sizes, are alike to ``one``."""
    return _within(one[:, None], others, sizes, np.floor((1 - similarity) * np.maximum(len(one), sizes) + 1e-9).astype(np.int32))


def _within(one: np.ndarray, others: np.ndarray, sizes: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which columns of ``others`` are at most ``most`` edits from ``one``, which has a
    column for each or one for all.

    All edit distances grow together, a letter of ``one`` at a time, as far from
    the diagonal as edits are allowed; columns above their limit are left."""
    reach = int(most.max())
    letters = np.zeros((len(one) + 2 * reach, len(sizes)), np.uint32)
    rows = min(len(others), len(one) + reach)
    letters[reach : reach + rows] = others[:rows]
    steps = np.arange(2 * reach + 1, dtype=np.int32)[:, None]
    costs = np.repeat(np.where(steps >= reach, steps - reach, 1 << 30), len(sizes), axis=1).astype(np.int32)
    left, alike = np.arange(len(sizes)), np.zeros(len(sizes), bool)
    for k in range(len(one)):
        best = costs + (letters[k : k + len(steps)] != one[k])
        np.minimum(best[:-1], costs[1:] + 1, out=best[:-1])
        costs = np.minimum.accumulate(best - steps, axis=0) + steps
        if k % 16 == 15:
            open_ = costs.min(axis=0) <= most[left]
            if not open_.all():
                left, costs, letters = left[open_], costs[:, open_], letters[:, open_]
                one = one[:, open_] if one.shape[1] > 1 else one
                if not len(left):
                    return alike
    alike[left] = costs[sizes[left] - len(one) + reach, np.arange(len(left))] <= most[left]
    return alike


def alike_pairs(one: list[str], two: list[str], similarity: float) -> np.ndarray:
    """Which pairs of lines are alike. The time for a distance grows with its limit, so
    a low one is tried first."""
    sizes = np.array([[len(line) for line in lines] for lines in (one, two)], np.int64)
    most = np.floor((1 - similarity) * sizes.max(axis=0) + 1e-9).astype(np.int32)
    maybe, out = close_by_counts(one, two, similarity), np.zeros(len(one), bool)
    for limit in (most // 5, most):
        ask = np.flatnonzero(maybe & ~out & (np.abs(sizes[0] - sizes[1]) <= limit))
        ask = ask[np.argsort(sizes[0, ask], kind="stable")]
        for part in np.split(ask, np.flatnonzero(np.diff(np.cumsum(sizes[0, ask]) // STRETCH)) + 1):
            if len(part):
                # An equal end, which changes no distance, makes the first lines equally long.
                size = sizes[0, part].max()
                first, second = np.full((len(part), size), 1 << 30, np.uint32), np.zeros((len(part), size + limit[part].max()), np.uint32)
                for k, i in enumerate(part):
                    a, b = (np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32) + 1 for line in (one[i], two[i]))
                    first[k, : len(a)] = a
                    second[k, : len(b)], second[k, len(b) : len(b) + size - len(a)] = b, 1 << 30
                out[part] = _within(np.ascontiguousarray(first.T), np.ascontiguousarray(second.T), sizes[1, part] + size - sizes[0, part], limit[part])
    return out


def link_lines(lines: list[str], levels: np.ndarray, parts: np.ndarray, block: int, level: int, similarity: float) -> np.ndarray:
    """For each line the position of one that stands for all lines reachable from
    it through similar ones.

    Lines meet in every block and level that they share; only in the first one
    are they compared, and only if nothing connects them yet. Lines that have
    most in common with the others come first, as they connect the most."""
    own = marks(lines) >> np.uint64(PLACE)
    _, at, times = np.unique(own, return_inverse=True, return_counts=True)
    order = np.argsort(-(times[at].reshape(own.shape) * (own > 0)).sum(axis=1), kind="stable")
    sizes = np.array([len(line) for line in lines])
    each = [np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32) + 1 for line in lines]
    counted = [(width, bags(each, width, kinds)) for width, kinds in BAGS]
    root, later, whole = np.arange(len(lines)), np.ones(len(lines), bool), (parts == parts[0]).all()
    for i in order:
        later[i] = False
        ask = later & (root != root[i]) & (np.minimum(levels, levels[i]) == level)
        ask &= np.abs(sizes - sizes[i]) <= (1 - similarity) * np.maximum(sizes, sizes[i]) + 1e-9
        ask = np.flatnonzero(ask if whole else ask & (parts != parts[i]))
        for width, bag in counted:
            apart = np.abs(bag[ask] - bag[i]).sum(axis=1, dtype=np.int16)
            ask = ask[apart <= 2 * width * ((1 - similarity) * np.maximum(sizes[ask], sizes[i]) + 1e-9)]
        ask = ask[own[i][((own[ask] == own[i]) & (own[i] > 0)).argmax(axis=1)] == block]
        if len(ask):
            letters = np.zeros((sizes[ask].max(), len(ask)), np.uint32)
            for k, j in enumerate(ask):
                letters[: sizes[j], k] = each[j]
            found = ask[within(each[i], letters, sizes[ask], similarity)]
            root[np.isin(root, root[found])] = root[i]
    return root


def similar_lines(documents: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between codes of different lines, which connect all that are
    alike and share a mark."""
    met = line_marks(documents).repartition(F.shiftright("mark", PLACE)).sortWithinPartitions("mark", "code").mapInArrow(
        lambda batches: meetings(batches, similarity), "block bigint, a bigint, b bigint").checkpoint()
    pairs = met.where("block is null").select("a", "b").distinct().checkpoint()

    # Similar lines are of the same level of length or of neighbouring ones.
    level = F.floor(F.log("length") / -math.log(similarity - 0.001)).cast("int")
    many = met.where("block is not null").select("block", F.col("a").alias("code"), F.col("b").alias("length")).withColumn(
        "own", level).withColumn("level", F.explode(F.array("own", F.col("own") - 1)))
    parts = many.groupBy("block", "level").agg(F.count("*").alias("size"), F.greatest(
        F.ceil(F.count("*") / PART_LINES), F.ceil(F.sum("length") / PART_LETTERS)).alias("parts")).where("size > 1")
    part = F.pmod(F.xxhash64("code", F.lit("part")), F.col("parts"))
    met = many.join(parts, ["block", "level"]).withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).select(
        "block", "level", "code", "own", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("code")).union(many.select("code"))
    texts = chosen_lines(documents, wanted).checkpoint()

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        codes = group["code"].to_numpy()
        root = link_lines(group["line"].tolist(), group["own"].to_numpy(), group["part"].to_numpy(), key[0], key[1], similarity)
        return pd.DataFrame({"a": codes, "b": codes[root]})[root != np.arange(len(codes))]

    linked = met.join(texts, "code").groupBy("block", "level", "low", "high").applyInPandas(link, "a bigint, b bigint")
    both = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "two"), "b")

    @F.arrow_udf("boolean")
    def alike(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(alike_pairs(one.to_pylist(), two.to_pylist(), similarity))

    return both.where(alike("one", "two")).select("a", "b").union(linked)


def drop_repeated_lines(documents: DataFrame, similarity: float = 0.9, least: int = 1) -> DataFrame:
    """Documents (id, text, other columns) without their repeated lines.

    Adds ``lines``, the number of lines before, and ``removed``; columns of these
    names are replaced. Lines are
    alike when their edit distance is at most 1 - ``similarity`` of the longer
    one's length in characters. Lines shorter than ``least`` always stay, as do blank
    ones. A missing text stays missing. Ids must be unique."""
    shared_dir(documents.sparkSession)
    with freed_shuffles(documents.sparkSession):
        groups = connected_components(similar_lines(documents.select("id", "text"), similarity))
        lines = line_codes(documents.select("id", "text"), max(least, 1)).checkpoint()
        distinct = lines.groupBy("code").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("times")).checkpoint()
    named = distinct.select("code", "first", "times").join(groups.withColumnRenamed("id", "code"), "code", "left")
    named = named.where("times > 1 or component is not null").withColumn("component", F.coalesce("component", "code"))
    kept = named.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = lines.select("id", "line", "code").join(named.join(kept, "component").select("code", "kept"), "code").where(
        "id <> kept.id or line <> kept.line")
    gone = repeated.groupBy("id").agg(F.collect_list("line").alias("_gone"))

    @F.arrow_udf("string")
    def without(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts, gone):
            places = set(places.as_py() or ())
            text = text.as_py()
            out.append("\n".join(x for k, x in enumerate(text.split("\n")) if k not in places) if places else text)
        return pa.array(out, pa.string())

    joined = documents.join(gone, "id", "left")
    breaks = F.char_length("text") - F.char_length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    return joined.select(*[without("text", "_gone").alias("text") if c == "text" else F.col(c) for c in documents.columns if c not in ("lines", "removed")],
                         F.coalesce(breaks + 1, F.lit(0)).alias("lines"), F.coalesce(F.size("_gone"), F.lit(0)).alias("removed"))
