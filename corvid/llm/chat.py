"""Chat records of many layouts as training text with a loss mask.

Datasets store the same thing, a conversation, as prompt and completion, as
instruction and output, or as a list of messages under various names.  A
record's layout is recognised by its schema fingerprint, a hash of the paths of
its nested fields.  The fingerprint selects a declarative mapping to canonical
turns (role, text), which one template then formats.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    ``messages`` is the path of a list of objects with the fields ``role`` and
    ``text``.  Without one, ``parts`` names the turns in order: a role and the
    fields that make up its text, which are joined by blank lines.  Parts of an
    ``optional`` field may be missing.  ``speakers`` translates role names."""

    name: str
    messages: tuple[str, ...] = ()
    role: str = "role"
    text: str = "content"
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: frozenset[str] = frozenset()
    speakers: dict[str, str] = field(default_factory=dict)

    def path_sets(self) -> Iterator[set[tuple[str, ...]]]:
        """All sets of field paths that a record of this layout can have."""
        if self.messages:
            each = (*self.messages, "*")
            yield from ({each}, {(*each, self.role)}, {(*each, self.text)}, {(*each, self.role), (*each, self.text)})
        else:
            names = [name for _, fields in self.parts for name in fields]
            for kept in product(*((True, False) if n in self.optional else (True,) for n in names)):
                yield {(n,) for n, keep in zip(names, kept) if keep}

    def turns(self, record: dict) -> list[tuple[str, str]]:
        if not self.messages:
            return [(role, "\n\n".join(filter(None, (_text(record[n]) for n in fields if n in record))))
                    for role, fields in self.parts if any(n in record for n in fields)]
        found = record
        for name in self.messages:
            found = found[name]
        roles = [_text(m.get(self.role)) for m in found]
        return [(self.speakers.get(role, role), _text(m.get(self.text))) for role, m in zip(roles, found)]


LAYOUTS = (
    Layout("messages", messages=("messages",)),
    Layout("speakers", messages=("conversations",), role="from", text="value",
           speakers={"human": "user", "gpt": "assistant"}),
    Layout("dialogue", messages=("dialogue", "turns"), role="speaker", text="text"),
    Layout("completion", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", parts=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=frozenset({"system", "input"})),
)


def _text(value: object) -> str:
    if value is None:
        return ""
    text = value if isinstance(value, str) else json.dumps(value)
    # JSON can spell half a surrogate pair, which is no character.
    return text if text.isascii() else re.sub("[\ud800-\udfff]", "�", text)


def field_paths(value: object, path: tuple[str, ...] = ()) -> set[tuple[str, ...]]:
    """Paths of all fields that hold no further fields; ``*`` stands for list items."""
    inner = value.items() if isinstance(value, dict) else (("*", v) for v in value) if isinstance(value, list) else ()
    found = set().union(*(field_paths(v, (*path, name)) for name, v in inner))
    return found or {(*path, "*") if isinstance(value, list) else path}


def fingerprint(paths: Iterable[tuple[str, ...]]) -> str:
    """A hash of a set of field paths."""
    return hashlib.blake2b(json.dumps(sorted(paths)).encode(), digest_size=8).hexdigest()


def layouts_by_fingerprint(layouts: Iterable[Layout]) -> dict[str, Layout]:
    return {fingerprint(paths): layout for layout in layouts for paths in layout.path_sets()}


# A control string within a text gets a backslash after its "<"; one that has
# some already gets one more, so that taking one away restores every text.
_CONTROL = re.compile(r"<(\\*/?turn)")
_ESCAPED = re.compile(r"<\\(\\*/?turn)")
_CLOSE = "</turn>\n"
_ROLE_CODES = (("%", "%25"), ("<", "%3C"), (">", "%3E"))


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def format_turns(turns: Iterable[tuple[str, str]], trained: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The training text of a conversation, and the spans (code points, end
    exclusive) of the texts said by ``trained``, on which the loss is taken."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = role
        for plain, code in _ROLE_CODES:
            name = name.replace(plain, code)
        head, body = f"<turn {name}>", escape(text)
        if role == trained:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, _CLOSE
        at += len(head) + len(body) + len(_CLOSE)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a training text was made from."""
    turns = []
    for part in formatted.split(_CLOSE)[:-1]:
        role, _, text = part.removeprefix("<turn ").partition(">")
        for plain, code in reversed(_ROLE_CODES):
            role = role.replace(code, plain)
        turns.append((role, unescape(text)))
    return turns


def _map_texts(rows: DataFrame, run: Callable[..., tuple], kinds: dict[str, pa.DataType], schema: str) -> DataFrame:
    """``run`` over the columns after the first, which is kept."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few at a time, since texts may be long.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = zip(*(run(*row) for row in zip(*(c.to_pylist() for c in part.columns[1:]))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(found, kinds.values()))],
                    [part.schema.names[0], *kinds])

    first = rows.schema.fields[0]
    return rows.mapInArrow(each, f"`{first.name}` {first.dataType.simpleString()}, {schema}")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def format_records(records: DataFrame, id_col: str = "conv_id", record: str = "record",
                   layouts: Iterable[Layout] = LAYOUTS, trained: str = "assistant") -> DataFrame:
    """JSON chat records as training text: ``id_col``, layout (its name),
    formatted, and loss (spans of the texts said by ``trained``, in code points).

    Null or missing roles and texts are empty, other values are written as JSON.
    Records that are null, no JSON object or of an unknown layout keep their row
    with the other columns null.  Repeated rows and ids stay."""
    known = layouts_by_fingerprint(layouts)

    def run(source: str | None) -> tuple:
        try:
            found = json.loads(source or "null")
        except (ValueError, RecursionError):
            found = None
        layout = known.get(fingerprint(field_paths(found))) if isinstance(found, dict) else None
        if layout is None:
            return None, None, None
        text, spans = format_turns(layout.turns(found), trained)
        return layout.name, text, [{"start": a, "end": b} for a, b in spans]

    return _map_texts(records.select(id_col, record), run,
                      {"layout": pa.string(), "formatted": pa.string(), "loss": _SPANS},
                      "layout string, formatted string, loss array<struct<start bigint, end bigint>>")


def read_formatted(texts: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Reads the result of ``format_records`` back: ``id_col``, turns (role, text),
    trained (the texts under the loss mask) and chars (code points of the whole).
    Null where nothing was formatted."""
    def run(formatted: str | None, loss: list | None) -> tuple:
        if formatted is None:
            return None, None, None
        return ([{"role": role, "text": text} for role, text in read_turns(formatted)],
                [unescape(formatted[span["start"]:span["end"]]) for span in loss], len(formatted))

    return _map_texts(texts.select(id_col, "formatted", "loss"), run,
                      {"turns": _TURNS, "trained": pa.list_(pa.string()), "chars": pa.int64()},
                      "turns array<struct<role string, text string>>, trained array<string>, chars bigint")
