"""Windows that stand in several places, found without bringing all texts together.

A window is a fixed number of words or bytes in a row. Its lead is the smallest
hash among the short sequences it holds, so equal windows have equal leads.
Neighbouring windows mostly share their lead and travel as one stretch. First
only leads are counted; stretches follow for leads that several places share,
grouped by lead, and the functions of ``passages`` and ``merging`` tell which
windows of a group are really equal.

A passage that very many texts share gives leads that would fill a task. The
stretches of such leads are cut into single windows, which are dealt out by a
hash of the whole window. Each task passes on only the places of a window that
still matter to others; for the rest the answer is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import settled, settled_by
from ledgerline.llm.tokens import mixed, small_batches, text_bytes, word_hashes

STRETCH = 64  # windows at most
TASK_BYTES = 2 << 20  # of stretches compared in one task
PART = 1 << 18  # bytes of texts hashed together, so that arrays stay in the processor's cache
RESULT = "key struct<id:bigint,rank:bigint,body:bigint,mark:bigint>, n bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
COMMON = 5000  # texts that share a lead, beyond which its stretches are cut into windows
MOST_COMMON = 1_000_000  # leads treated so, at most
REMEMBERED = 200_000  # pieces of common leads a task keeps in mind
_SHORT = np.uint64(16)  # leads and text numbers travel with 48 bits


@dataclass(frozen=True)
class Unit:
    """What windows are made of: ``words``, or else bytes. ``gram``, a power of two, is the length of the hashed sequences, at least 16 for bytes."""

    words: bool
    width: int
    gram: int

    def symbols(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The symbols, where each starts and ends, and the first one of each text."""
        if self.words:
            return word_hashes(data, edges)
        places = np.arange(len(data) + 1)
        return data, places[:-1], places[1:], edges

    def grams(self, symbols: np.ndarray) -> np.ndarray:
        """A hash of the ``gram`` symbols that start at each place."""
        size = 1
        if not self.words:  # eight bytes are read as one number
            symbols, size = np.ndarray(len(symbols) - 7, "<u8", np.ascontiguousarray(symbols), strides=(1,)), 8
        while size < self.gram:
            symbols = mixed(symbols[:-size] * np.uint64(2 * size + 1) + (symbols[size:] ^ np.uint64(size)))
            size *= 2
        return symbols


def stretches(symbols: np.ndarray, first: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, lead and text of every stretch."""
    count = len(symbols) - unit.width + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    lead, size, all_ = unit.grams(symbols), 1, unit.width - unit.gram + 1
    while 2 * size <= all_:
        lead, size = np.minimum(lead[:-size], lead[size:]), 2 * size
    lead = np.minimum(lead[:count], lead[all_ - size:all_ - size + count])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:count]
    valid = np.arange(count) + unit.width <= first[text + 1]
    change = np.ones(count, bool)
    change[1:] = (lead[1:] != lead[:-1]) | (text[1:] != text[:-1])
    begin = np.maximum.accumulate(np.where(change, np.arange(count), 0))
    starts = np.flatnonzero(valid & ((np.arange(count) - begin) % STRETCH == 0))
    following = np.append(starts[1:], count)
    ends = np.minimum(following, first[text[starts] + 1] - unit.width + 1)
    return starts, ends - starts, lead[starts], text[starts]


def _wholes(symbols: np.ndarray, unit: Unit) -> np.ndarray:
    """A hash of the whole window that starts at each place."""
    count, size = len(symbols) - unit.width + 1, 1
    while 2 * size <= unit.width:
        symbols, size = mixed(symbols[:-size] * np.uint64(257) + symbols[size:]), 2 * size
    return mixed(symbols[:count] * np.uint64(257) + symbols[unit.width - size:][:count])


def _holds_twice(symbols: np.ndarray, starts: np.ndarray, unit: Unit) -> np.ndarray:
    """Stretches with a window that stands again within STRETCH symbols, as in a text of one repeated word."""
    whole = _wholes(symbols, unit)
    again = np.zeros(len(whole), bool)
    for distance in range(1, min(STRETCH, len(whole))):
        again[:-distance] |= whole[:-distance] == whole[distance:]
    return np.logical_or.reduceat(again, starts) if len(starts) else again[:0]


def _leads(unit: Unit, later_only: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The leads of each text, and whether it is already known that they are ``shared``.

    Of the texts of a batch that share a lead, one tells the other batches; the
    rest get a ``salt``, so that no lead gathers all of its texts in one place.
    """
    def of_part(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbols, _, _, first = unit.symbols(*text_bytes(part.column(1)))
        start, _, lead, text = stretches(symbols, first, unit)
        twice = _holds_twice(symbols, start, unit) if unit.words and len(start) else np.zeros(len(start), bool)
        order = np.lexsort((lead, text))
        lead, text, twice = lead[order], text[order], twice[order]
        at = np.flatnonzero(_changes(lead) | _changes(text))
        again = (np.diff(np.append(at, len(lead))) > 1) | (np.logical_or.reduceat(twice, at) if len(at) else twice)
        body = part.column(0).to_numpy().view(np.uint64) >> _SHORT
        return lead[at] >> _SHORT, body[text[at]], again & (not later_only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [of_part(part) for part in small_batches(batch, 1, PART)]
            if not parts:
                continue
            lead, short, again = map(np.concatenate, zip(*parts))
            order = np.lexsort((short, lead))
            order = order[_changes(lead[order]) | _changes(short[order])]
            lead, short, again = lead[order], short[order], again[order]
            first = _changes(lead)
            at = np.flatnonzero(first)
            texts = np.diff(np.append(at, len(lead)))
            shared = again | np.repeat(texts > 1, texts)
            columns = [lead.view(np.int64), np.where(first, 0, short).astype(np.int64), short.view(np.int64), shared]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["lead", "salt", "short", "shared"])
    return run


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


class _Known:
    """Pieces of common leads that a task has passed on, to tell which further places need no comparison."""

    def __init__(self, later_only: bool):
        self.later_only = later_only
        self.places: dict[bytes, int] = {}

    def repeats(self, piece: bytes, doc: int) -> bool:
        """Whether places passed on before already show that all windows of this one are repeated."""
        if len(self.places) >= REMEMBERED:
            self.places.clear()
        before = self.places.get(piece)
        if self.later_only:  # an earlier document has it
            self.places[piece] = doc if before is None else min(before, doc)
            return before is not None and before < doc
        self.places[piece] = (before or 0) + 1  # two places have it, and know of each other
        return (before or 0) >= 2


def _cut(unit: Unit, tasks: int, common: np.ndarray, later_only: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The stretches of shared leads with the task that compares them; those without a ``piece`` are known to repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_stretches, known_windows = _Known(later_only), _Known(later_only)
        for batch in batches:
            for part in small_batches(batch, 2, PART):
                data, edges = text_bytes(part.column(2))
                symbols, begins, ends, first = unit.symbols(data, edges)
                start, count, lead, text = stretches(symbols, first, unit)
                short = (lead >> _SHORT).view(np.int64)
                wanted = part.column(3)
                flat, sizes = wanted.flatten().to_numpy(), np.diff(wanted.offsets.to_numpy())
                pairs = mixed(flat.view(np.uint64) + mixed(np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)))
                chosen = np.isin(mixed(short.view(np.uint64) + mixed(text.astype(np.uint64))), pairs)
                start, count, short, text = start[chosen], count[chosen], short[chosen], text[chosen]
                ids = part.column(1).to_numpy()

                def cut(start: np.ndarray, count: np.ndarray) -> list[bytes | None]:
                    return [data[i:j].tobytes() for i, j in zip(begins[start], ends[start + count + unit.width - 2])]

                pieces = cut(start, count)
                crowded = np.isin(short, common)
                if crowded.any():
                    at = np.flatnonzero(crowded)
                    known = np.array([known_stretches.repeats(pieces[i], ids[text[i]]) for i in at])
                    open_, done = at[~known], at[known]
                    size = count[open_]
                    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    windows, owner = np.repeat(start[open_], size) + within, np.repeat(text[open_], size)
                    single = [None if known_windows.repeats(piece, ids[t]) else piece for piece, t in zip(cut(windows, np.ones_like(windows)), owner)]
                    # Neighbours known to repeat travel as one row.
                    known = np.array([piece is None for piece in single], bool)
                    heads = np.flatnonzero(~known | _changes(known) | (within == 0))
                    length = np.diff(np.append(heads, len(known)))
                    windows, owner, single = windows[heads], owner[heads], [single[i] for i in heads]
                    rest = np.flatnonzero(~crowded)
                    pieces = [pieces[i] for i in rest] + [None] * len(done) + single
                    # What is known to repeat needs no comparison, so any task will do.
                    short = np.concatenate([short[rest], start[done], (_wholes(symbols, unit)[windows] >> _SHORT).view(np.int64)])
                    start, count, text = (np.concatenate(x) for x in (
                        (start[rest], start[done], windows), (count[rest], count[done], length), (text[rest], text[done], owner)))
                marks = part.column(0).to_numpy()[text]
                task = np.where([piece is None for piece in pieces], marks, short) % tasks if pieces else short
                yield pa.RecordBatch.from_arrays([pa.array(task), pa.array(short), pa.array(marks), pa.array(ids[text]),
                                                  pa.array(start - first[text]), pa.array(count), pa.array(pieces, pa.binary())],
                                                 ["task", "lead", "mark", "id", "start", "windows", "piece"])
    return run


def _answers(solve: Callable) -> Callable[[pa.Table], pa.Table]:
    """Runs of windows found elsewhere, from the stretches of one task.

    ``solve`` gets the different pieces, and for each stretch its piece, lead
    and document, and says for every window of every stretch if it repeats.
    """
    def run(table: pa.Table) -> pa.Table:
        settled_before = table.filter(pc.is_null(table.column("piece")))
        certain = pa.table({"mark": settled_before.column("mark"), "run": pa.array(
            (settled_before.column("start").to_numpy() << 8) + settled_before.column("windows").to_numpy() - 1)})
        table = table.filter(pc.is_valid(table.column("piece")))
        return pa.concat_tables([certain, compared(table)]) if len(table) else certain

    def compared(table: pa.Table) -> pa.Table:
        known: dict[bytes, int] = {}
        piece = np.array([known.setdefault(x, len(known)) for x in table.column("piece").to_pylist()])
        windows, start = table.column("windows").to_numpy(), table.column("start").to_numpy()
        repeats = solve(list(known), piece, table.column("lead").to_numpy(), table.column("id").to_numpy(), windows)
        edge = np.concatenate([[0], np.cumsum(windows)])
        row = np.repeat(np.arange(len(windows)), windows)
        before = np.concatenate([[False], repeats[:-1]])
        before[edge[:-1]] = False
        after = np.concatenate([repeats[1:], [False]])
        after[edge[1:] - 1] = False
        a, b = np.flatnonzero(repeats & ~before), np.flatnonzero(repeats & ~after)
        place = lambda x: start[row[x]] + x - edge[row[x]]
        return pa.table({"mark": table.column("mark").to_numpy()[row[a]], "run": (place(a) << 8) + (b - a)})
    return run


def _removal(unit: Unit, answered: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What stays of each text; before windows are ``answered``, texts with shared leads are passed on as well."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, 1):
                texts = part.column(1).cast(pa.binary()).to_pylist()
                runs = part.column(3).to_pylist() if answered else [None] * len(texts)
                columns = [list(x) for x in zip(*map(removed, [unit] * len(texts), texts, runs))] or [[]] * 4
                results = [*[pa.array(x, pa.int64()) for x in columns[:3]], pa.array(columns[3], pa.string())]
                names = ["key", "n", "n_removed", "n_spans", "kept_sha256"]
                if answered:
                    yield pa.RecordBatch.from_arrays([part.column(0), *results], names)
                else:
                    asked = part.column(2).is_valid().to_pylist()
                    waiting = pa.array([text if ask else None for text, ask in zip(texts, asked)], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([part.column(0), *results, waiting, part.column(2)], [*names, "text", "leads"])
    return run


def removed(unit: Unit, text: bytes, runs: list[int] | None) -> tuple[int, int, int, str]:
    """Symbols, removed symbols, removed runs, and the digest of what stays."""
    data = np.frombuffer(text, np.uint8)
    _, begins, ends, _ = unit.symbols(data, np.array([0, len(data)]))
    depth = np.zeros(len(begins) + 1, np.int64)
    if runs:
        found = np.array(runs)
        np.add.at(depth, found >> 8, 1)
        np.add.at(depth, (found >> 8) + (found & 255) + unit.width, -1)
    gone = np.cumsum(depth[:-1]) > 0
    spans = int((gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]).sum())
    stays = b" ".join([text[i:j] for i, j in zip(begins[~gone], ends[~gone])]) if unit.words else data[~gone].tobytes()
    return len(gone), int(gone.sum()), spans, hashlib.sha256(stays).hexdigest()


def without_repeats(docs: DataFrame, unit: Unit, solve: Callable, later_only: bool, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row ``id``, ``n``, ``n_removed``, ``n_spans`` and ``kept_sha256`` after repeated windows are removed.

    With ``later_only`` a window stays in the documents with the smallest id
    that hold it, else it goes everywhere. Null counts as an empty text. Rows
    with equal texts are compared with others once; a null id comes last.
    """
    last = F.lit(2**63 - 1)
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "*", F.xxhash64("text").alias("body"), F.coalesce("id", last).alias("rank"), F.xxhash64("id", "text").alias("mark"))
    leads = rows.select("body", "text").mapInArrow(_leads(unit, later_only), "lead bigint, salt bigint, short bigint, shared boolean")
    of_lead = Window.partitionBy("lead", "salt")
    shared = (F.min("short").over(of_lead) != F.max("short").over(of_lead)) | F.max("shared").over(of_lead)
    wanted = settled(leads.withColumn("shared", shared).where("shared").groupBy("short").agg(F.collect_set("lead").alias("leads")), "leads")
    bodies = settled(rows.groupBy("body").agg(F.min("rank").alias("first"), F.min_by("mark", "rank").alias("mark"), F.count("*").alias("copies")), "bodies")
    asked = bodies.join(wanted, F.shiftrightunsigned("body", 16) == F.col("short")).select("mark", "leads")
    # Texts move once: the merge join deals them out by mark, and they are kept that way for the join with the answers.
    joined = rows.join(asked.hint("merge"), "mark", "left").select(F.struct("id", "rank", "body", "mark").alias("key"), "text", "leads")
    first_results = joined.mapInArrow(_removal(unit, False), f"{RESULT}, text string, leads array<bigint>")
    texts = settled_by(first_results.withColumn("mark", F.col("key.mark")), "texts", "mark")
    amount = wanted.agg(F.sum(F.size("leads"))).first()[0] or 0
    common = _common_leads(wanted, amount)
    tasks = 1 + amount * 2 * unit.width * (6 if unit.words else 1) // TASK_BYTES
    pieces = texts.where("leads is not null").select("mark", "key.rank", "text", "leads").mapInArrow(
        _cut(unit, tasks, common, later_only), "task bigint, lead bigint, mark bigint, id bigint, start bigint, windows bigint, piece binary")
    runs = pieces.groupBy("task").applyInArrow(_answers(solve), "mark bigint, run bigint").groupBy("mark").agg(F.collect_set("run").alias("runs"))
    answers = settled(runs, "runs")
    return _assembled(texts, bodies, answers, unit, later_only)


def _common_leads(wanted: DataFrame, amount: int) -> np.ndarray:
    """Leads that more than COMMON texts share.

    They are sent to all tasks. Each also holds more than one part in
    MOST_COMMON of the whole ``amount``, so there are never more of them.
    """
    least = max(COMMON, amount // MOST_COMMON)
    counts = wanted.select(F.explode("leads").alias("lead")).groupBy("lead").count()
    return counts.where(F.col("count") > least).select("lead").toArrow().column("lead").to_numpy()


def _assembled(texts: DataFrame, bodies: DataFrame, answers: DataFrame, unit: Unit, later_only: bool) -> DataFrame:
    """Remove the windows found; texts without any need no join with the answers."""
    found = texts.where("leads is not null").join(answers, "mark", "left").select("key", "text", "leads", "runs").mapInArrow(_removal(unit, True), RESULT)
    done = texts.where("leads is null").drop("text", "leads", "mark").unionAll(found).select("key.*", "n", "n_removed", "n_spans", "kept_sha256")
    copied = (F.col("rank") > F.col("first")) if later_only else (F.col("copies") > 1)
    gone = copied & (F.col("n") >= unit.width)
    return done.join(bodies.select("body", "first", "copies").where("copies > 1"), "body", "left").withColumn("gone", F.coalesce(gone, F.lit(False))).select(
        "id", "n", F.when(F.col("gone"), F.col("n")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(F.col("gone"), 1).otherwise(F.col("n_spans")).cast("bigint").alias("n_spans"),
        F.when(F.col("gone"), hashlib.sha256(b"").hexdigest()).otherwise(F.col("kept_sha256")).alias("kept_sha256"))
