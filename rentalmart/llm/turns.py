"""Repair conversations so that users and assistants take turns, with the cheapest edits.

A repaired conversation is empty, or has an optional system message and then
pairs of a user's and an assistant's message. The grammar for this is in Chomsky
normal form: a nonterminal (p, q) stands for messages that lead from state p to
state q, and derives either one message, edited in some way, or (p, r) and then
(r, q). Messages may be inserted before each one and at the end. For every span
of messages, a cell holds the cheapest edits of each nonterminal, ties going to
the edits that sort first. Cells are combined bottom-up, spans of one length
giving those of twice the length; the nonterminals name the states on both
sides, so one way to divide a span covers all.

Conversations are cut into blocks of messages, which Spark sorts, compares and
edits in parallel. Only a letter for each message is brought together for a
whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentalmart.llm.batches import SLICE_ROWS, map_slices
from rentalmart.session import new_run_dir

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STATES = range(4)
NEXT = {("s", START): AFTER_SYSTEM, ("u", START): AFTER_USER, ("u", AFTER_SYSTEM): AFTER_USER,
        ("u", AFTER_ASSISTANT): AFTER_USER, ("a", AFTER_USER): AFTER_ASSISTANT}
COMPLETE = (START, AFTER_ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs
# One letter for each message: by fault, for the roles system, user, assistant and any other.
LETTERS = {"": "suax", "truncated": "SUAX", "duplicate": "1234", "blank": "5678"}
BLOCK_ROWS = 256
MEMO_LETTERS = 16
_WORD = re.compile(r"[^\x20\x09-\x0D]")
_ENDED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")
_BLOCK = ("conv_id long, place long, rows array<struct<role string, text string>>, letters string, first_turn long, "
          "last_turn long, turns long, digests array<long>")
_PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "parts array<struct<place: long, state: int, begin: long, edits: string>>")

Cell = dict[tuple[int, int], tuple[int, str]]


def _cheapest(options) -> Cell:
    cell: Cell = {}
    for key, value in options:
        if key not in cell or value < cell[key]:
            cell[key] = value
    return cell


def combine(one: Cell, other: Cell) -> Cell:
    """The cell of two neighbouring spans taken together."""
    return _cheapest(((p, q), (cost + more, edits + then)) for (p, r), (cost, edits) in one.items()
                     for (at, q), (more, then) in other.items() if at == r)


def _insertions() -> Cell:
    """The cheapest messages to insert, if any, to get from one state to another."""
    cell = {(p, p): (0, "") for p in STATES}
    one = {(p, q): (INSERT, "I") for (role, p), q in NEXT.items() if role != "s"}
    for _ in STATES:
        cell = _cheapest([*cell.items(), *combine(cell, one).items()])
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def letter_cell(letter: str) -> Cell:
    """The cell of a single message and what may be inserted before it."""
    edits = [((p, p), (DELETE, "D")) for p in STATES]
    if letter in LETTERS[""] + LETTERS["truncated"]:
        more = CUT_OFF if letter in LETTERS["truncated"] else 0
        edits += [((p, q), (more, "K")) for (role, p), q in NEXT.items() if role == letter.lower()]
        edits += [((p, q), (more + RENAME, "R")) for (role, p), q in NEXT.items() if role != "s"]
    return combine(INSERTIONS, _cheapest(edits))


@lru_cache(maxsize=100_000)
def _short_cell(letters: str) -> Cell:
    if len(letters) == 1:
        return letter_cell(letters)
    half = 1 << (len(letters) - 1).bit_length() - 1
    return combine(_short_cell(letters[:half]), _short_cell(letters[half:]))


def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and initials (Keep, Rename, Delete, Insert) of the cheapest edits of a conversation."""
    cells = [_short_cell(letters[i:i + MEMO_LETTERS]) for i in range(0, len(letters), MEMO_LETTERS)]
    while len(cells) > 1:
        cells = [combine(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    whole = combine(cells[0], INSERTIONS) if cells else INSERTIONS
    return min(whole[START, q] for q in COMPLETE if (START, q) in whole)


def edit_steps(letters: str, edits: str, state: int = START):
    """For each edit: its initial, the number of its message (the next one's for an insertion), the new role, the state after it."""
    at = 0
    for edit in edits:
        role = None
        if edit != "D":
            role = letters[at].lower() if edit == "K" else "a" if state == AFTER_USER else "u"
            state = NEXT[role, state]
        yield edit, at, role, state
        at += edit != "I"


def _letter(role: str, text: str, seen: bool) -> str:
    fault = "blank" if not _WORD.search(text) else "duplicate" if seen else "" if _ENDED.search(text) else "truncated"
    return LETTERS[fault]["sua".find(role[:1]) if role else 3]


def _make_block(conv_id: int, place: int, rows: list[tuple], whole: bool) -> dict:
    """A block of messages; ``whole`` if it surely is a whole conversation, else it gets digests to compare with other blocks."""
    letters, seen = [], set()
    for _, *message in rows:
        letters.append(_letter(*message, tuple(message) in seen))
        seen.add(tuple(message))
    turns = [turn for turn, *_ in rows if turn is not None]
    digests = None if whole else [xxhash.xxh3_64_intdigest(f"{role}\0{text}".encode()) - (1 << 63) for _, role, text in rows]
    return {"conv_id": conv_id, "place": place, "rows": [{"role": role, "text": text} for _, role, text in rows],
            "letters": "".join(letters), "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None,
            "turns": len(set(turns)), "digests": digests}


def _blocks(rows: DataFrame) -> DataFrame:
    """Cut each conversation, in order, into blocks of at most ``BLOCK_ROWS`` messages; ``place`` gives their order."""
    target = to_arrow_schema(StructType.fromDDL(_BLOCK))
    order = ["conv_id", "turn", "role", "text"]

    def cut(batches):
        place, now, held, begun = TaskContext.get().partitionId() << 40, None, [], False
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                done = []
                for conv_id, *message in zip(*batch.slice(at, SLICE_ROWS).to_pydict().values(), strict=True):
                    if held and (conv_id != now or len(held) == BLOCK_ROWS):
                        done.append(_make_block(now, place, held, begun and conv_id != now))
                        place, held, begun = place + 1, [], conv_id != now
                    now = conv_id
                    held.append(message)
                yield pa.RecordBatch.from_pylist(done, schema=target)
        if held:
            yield pa.RecordBatch.from_pylist([_make_block(now, place, held, False)], schema=target)

    return rows.select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, _BLOCK)


def _repeats_between_blocks(blocks: DataFrame) -> DataFrame:
    """Messages that an earlier block of their conversation has: ``conv_id``, ``place`` and ``repeated``, their numbers."""
    one = blocks.filter("digests is not null").select("conv_id", "place", F.posexplode("digests").alias("at", "digest"))
    several = (one.groupBy("conv_id", "digest").agg(F.min("place").alias("_first"), F.max("place").alias("_last"))
               .filter("_first < _last").drop("_last"))
    return (one.join(several, ["conv_id", "digest"]).filter("place > _first")
            .groupBy("conv_id", "place").agg(F.collect_set("at").alias("repeated")))


def _plan(conv_id: int, blocks: list[dict]) -> dict:
    """Faults of a conversation and its cheapest edits, as a whole and for each block."""
    blocks = sorted(blocks, key=lambda block: block["place"])
    traces, turns, last, first = [], 0, None, None
    for block in blocks:
        letters = list(block["letters"])
        for at in block["repeated"] or ():
            if letters[at] not in LETTERS["blank"]:
                letters[at] = LETTERS["duplicate"][_role(letters[at])]
        traces.append("".join(letters))
        if block["turns"]:
            turns += block["turns"] - (block["first_turn"] == last)
            first, last = block["first_turn"] if first is None else first, block["last_turn"]
    trace = "".join(traces)
    cost, audit = cheapest_edits(trace)
    roles = trace.translate(_ROLE_LETTERS)
    legal = sum(roles[i:i + 2] in LEGAL_PAIRS for i in range(len(roles) - 1))
    count = {fault: sum(map(trace.count, letters)) for fault, letters in LETTERS.items()}
    return {"conv_id": conv_id, "gaps": last - first + 1 - turns if turns else 0, "blank": count["blank"],
            "duplicate": count["duplicate"], "truncated": count["truncated"], "illegal": len(trace) - 1 - legal,
            "cost": cost, "audit": audit, "parts": _parts(blocks, traces, audit)}


def _role(letter: str) -> int:
    return next(letters.index(letter) for letters in LETTERS.values() if letter in letters)


_ROLE_LETTERS = str.maketrans({letter: "suax"[i] for letters in LETTERS.values() for i, letter in enumerate(letters)})


def _parts(blocks: list[dict], traces: list[str], audit: str) -> list[dict]:
    """The edits of each block, with the state before them and the number of messages of the result before them."""
    ends, end = [], 0
    for trace in traces:
        end += len(trace)
        ends.append(end)
    parts, begin, state, written, block = [], 0, START, 0, 0
    now = {"place": blocks[0]["place"], "state": START, "begin": 0}
    for i, (_, at, role, state_after) in enumerate(edit_steps("".join(traces), audit)):
        if at >= ends[block] and block + 1 < len(blocks):
            parts.append(now | {"edits": audit[begin:i]})
            begin, block = i, block + 1
            now = {"place": blocks[block]["place"], "state": state, "begin": written}
        state, written = state_after, written + (role is not None)
    return [*parts, now | {"edits": audit[begin:]}]


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of each conversation and repair it: a report and the repaired messages.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's messages go by
    ``turn``, nulls first, then by role and text. A role counts by its initial:
    s, u or a. A null role or text counts as one blank. Rows without ``conv_id``
    are left out, and other columns are ignored.

    The report has one row for each ``conv_id``: ``gaps`` (turns missing between
    the first and the last), the number of messages that are ``blank``,
    ``duplicate`` (role and text came earlier) or ``truncated`` (the text doesn't
    end in ``.``, ``!`` or ``?``), counting only the first of these that holds;
    ``illegal`` pairs of neighbours, and ``cost`` and ``audit`` of the cheapest
    repair. ``audit`` has an initial for each edit in order: Keep costs 0, Rename
    to user or assistant 2, Delete 3, Insert an empty message of either 2; a
    truncated message that stays adds 1. Blank and duplicate ones must go.

    The repaired messages are ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    Blocks and plans are written under ``spark.checkpoint.dir``.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "conversations")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    filled = rows.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(x, F.lit(" ")).alias(x) for x in ("role", "text")])
    blocks = written(_blocks(filled), "blocks")
    traced = blocks.select("conv_id", "place", "letters", "first_turn", "last_turn", "turns").join(
        _repeats_between_blocks(blocks), ["conv_id", "place"], "left")
    gathered = traced.groupBy("conv_id").agg(F.collect_list(F.struct([x for x in traced.columns if x != "conv_id"])).alias("blocks"))

    names = StructType.fromDDL(_PLAN).names

    def make_plans():
        def work(columns):
            plans = [_plan(*row) for row in zip(columns["conv_id"], columns["blocks"], strict=True)]
            return {name: [plan[name] for plan in plans] for name in names}
        return work

    plans = written(map_slices(gathered, _PLAN, make_plans), "plans")

    def make_edits():
        def work(columns):
            out = {"conv_id": [], "position": [], "role": [], "text": []}
            for conv_id, messages, letters, state, begin, edits in zip(*columns.values(), strict=True):
                for edit, at, role, _ in edit_steps(letters, edits, state):
                    if role is None:
                        continue
                    new_role = messages[at]["role"] if edit == "K" else "user" if role == "u" else "assistant"
                    for name, value in zip(out, (conv_id, begin, new_role, "" if edit == "I" else messages[at]["text"]), strict=True):
                        out[name].append(value)
                    begin += 1
            return out
        return work

    edited = blocks.join(plans.select("conv_id", F.inline("parts")), ["conv_id", "place"]).select(
        "conv_id", "rows", "letters", "state", "begin", "edits")
    repaired = map_slices(edited, "conv_id long, position long, role string, text string", make_edits)
    return plans.drop("parts"), repaired


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text``, joined by line breaks: ``conv_id`` and ``sha256`` in hexadecimal.

    Such a digest needs all messages of a conversation in order; they pass through a task one by one.
    """
    schema = "conv_id long, sha256 string"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        now, digest = None, None
        for batch in batches:
            done = {"conv_id": [], "sha256": []}
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if digest is None or conv_id != now:
                    if digest is not None:
                        done["conv_id"].append(now)
                        done["sha256"].append(digest.hexdigest())
                    now, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict(done, schema=target)
        if digest is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": [now], "sha256": [digest.hexdigest()]}, schema=target)

    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .select("conv_id", "role", "text").mapInArrow(run, schema))
