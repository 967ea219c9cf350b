"""Chat formatting: records of many layouts become canonical turns, then marked training text.

A record's layout is recognised by a fingerprint: a hash of the nested paths of the fields it uses.
``LAYOUTS`` maps each known layout to where its roles and texts are. Turns are marked with control
strings; the same strings inside a text are escaped, so the format can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layout: (list of turns or None, [(role field or fixed role, text field), ...]). A fixed role starts with "=".
LAYOUTS = {
    "turn": (None, [("role", "text")]),
    "message": (None, [("role", "content")]),
    "messages": ("messages", [("role", "content")]),
    "conversations": ("conversations", [("from", "value")]),
    "prompt": (None, [("=user", "prompt"), ("=assistant", "completion")]),
    "prompt_response": (None, [("=user", "prompt"), ("=assistant", "response")]),
    "instruction": (None, [("=user", "instruction"), ("=assistant", "output")]),
    "instruction_input": (None, [("=user", "instruction"), ("=user", "input"), ("=assistant", "output")]),
    "question": (None, [("=user", "question"), ("=assistant", "answer")]),
    "system_question": (None, [("=system", "system"), ("=user", "question"), ("=assistant", "response")]),
}
#: What records with ``from`` and ``value`` call the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN_START, ROLE_END, TURN_END = "<|turn|>", "<|text|>", "</s>"
#: Control strings of this and other chat templates. Escaping adds a backslash after the first character.
CONTROL = re.compile(r"([<\[])(\\*)(\|[A-Za-z_]+\|>|/?s>|/?INST\]|/?SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|[A-Za-z_]+\|>|/?s>|/?INST\]|/?SYS>>)")


def paths(value: object, at: str = "") -> set[str]:
    """Nested field paths of a JSON value; all elements of a list share one path."""
    if isinstance(value, dict):
        return set().union(*(paths(v, f"{at}.{k}") for k, v in value.items())) if value else {at}
    if isinstance(value, list):
        return set().union(*(paths(v, f"{at}[]") for v in value)) if value else {f"{at}[]"}
    return {at}


def fingerprint(field_paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(field_paths)).encode(), digest_size=8).hexdigest()


def layout_paths(layout: tuple) -> set[str]:
    many, turns = layout
    prefix = f".{many}[]" if many else ""
    return {f"{prefix}.{name}" for turn in turns for name in turn if name[0] != "="}


MAPPINGS = {fingerprint(layout_paths(layout)): (name, layout) for name, layout in LAYOUTS.items()}


@lru_cache(maxsize=4096)
def find_mapping(field_paths: frozenset[str]) -> tuple[str | None, tuple | None]:
    """The mapping of the layout that uses most of a record's fields; other fields may stand beside them."""
    used = [p for p in map(layout_paths, LAYOUTS.values()) if p <= field_paths]
    return MAPPINGS[fingerprint(max(used, key=len))] if used else (None, None)


def canonical_turns(record: str | None) -> tuple[str | None, list[tuple[str, str]]]:
    """(layout, [(role, text), ...]) of a JSON record; an unknown layout is None and has no turns."""
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None, []
    name, layout = find_mapping(frozenset(paths(value)))
    if name is None:
        return None, []
    many, turns = layout
    found = []
    for item in value[many] if many else [value]:
        for role, text in turns:
            said, spoken = role[1:] if role[0] == "=" else item.get(role), item.get(text)
            said = "" if said is None else str(said)
            said = ROLES.get(said, said) if name == "conversations" else said
            found.append((said, "" if spoken is None else str(spoken)))
    return name, found


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(role: str, text: str) -> str:
    return f"{TURN_START}{escape(role)}{ROLE_END}{escape(text)}{TURN_END}"


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``render`` wrote one after another."""
    turns = (t.partition(ROLE_END) for t in re.split(re.escape(TURN_END + TURN_START), formatted[len(TURN_START) : -len(TURN_END)]))
    return [(unescape(role), unescape(text)) for role, _, text in turns] if formatted else []


def format_records(records: DataFrame, record: Column, keys: list[str]) -> DataFrame:
    """One row per record: ``keys``, its ``layout``, the ``formatted`` text and its loss spans.

    ``record`` is a JSON text of any layout in ``LAYOUTS``. ``loss`` lists the (start, end) of the text
    that training learns to write: the assistant's, as formatted. Null, broken or unknown records
    have a null layout and an empty text. Other columns are ignored.
    """
    schema = records.select(*keys).schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for value in batch["__record"]:
                layout, turns = canonical_turns(value)
                pieces, loss, at = [], [], 0
                for role, text in turns:
                    pieces.append(render(role, text))
                    at += len(pieces[-1])
                    if role == "assistant":
                        end = at - len(TURN_END)
                        loss.append({"start": end - len(escape(text)), "end": end})
                made.append((layout, "".join(pieces), loss))
            out = pd.DataFrame(made, columns=["layout", "formatted", "loss"], index=batch.index)
            yield pd.concat([batch[keys], out], axis=1)

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return records.select(*keys, record.alias("__record")).mapInPandas(
        run, f"{types}, layout string, formatted string, loss array<struct<start:int,end:int>>"
    )


def summarise_conversations(formatted: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """Per conversation, what its formatted records say when read back.

    Rows are dealt by conversation and sorted, then read as a stream: digests are updated turn by turn,
    so a conversation of any length takes no more memory than one batch.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = state = None

        def result() -> dict:
            turns, loss = state.pop("turns"), state.pop("loss")
            return state | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

        for batch in batches:
            done = []
            for key, text, spans in zip(batch["key"], batch["formatted"], batch["loss"]):
                if state is None or key != current:
                    if state is not None:
                        done.append(result())
                    current = key
                    state = {"key": key, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    state |= {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
                for role, said in parse(text):
                    state["n_turns"] += 1
                    state["turns"].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                for span in spans:
                    learned = unescape(text[span["start"] : span["end"]])
                    state["loss_chars"] += len(learned)
                    state["loss"].update(learned.encode("utf-8", "surrogatepass"))
                state["formatted_chars"] += len(text)
            yield pd.DataFrame(done, columns=COLUMNS)
        if state is not None:
            yield pd.DataFrame([result()], columns=COLUMNS)

    kind = formatted.schema[conversation].dataType.simpleString()
    rows = formatted.select(F.col(conversation).alias("key"), *order, "formatted", "loss").where("key IS NOT NULL")
    dealt = rows.repartition("key").sortWithinPartitions("key", *order).select("key", "formatted", "loss")
    types = f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return dealt.mapInPandas(run, types).withColumnRenamed("key", conversation)


COLUMNS = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` (conv_id, turn, role, text), one record each, and summarises each conversation.

    Turns are ordered by ``turn``; nulls come first and ties follow role, then text. A null text or role
    is empty. Repeated rows are repeated turns. Rows without a conversation are left out.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    rows = turns.select("conv_id", "turn", F.col("role").alias("said_by"), F.col("text").alias("said"), "role", "text")
    formatted = format_records(rows, record, ["conv_id", "turn"])
    return summarise_conversations(formatted, "conv_id", ["turn", "formatted"])
