"""Chat formatting: typed content parts become one training text with a loss mask.

A visitor walks the parts of a turn in order. Text goes through :func:`escape`; an image, audio or
document part leaves a numbered placeholder, and its reference and the tokens it expands to are recorded.
Turns are formatted one by one, so a conversation of any length never has to fit into one row; written in
turn order, the fragments of a conversation are its training text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

HEAD, END = "<turn:{role}>\n", "</turn>\n"
# Every mark of the template holds angle brackets, which escaped texts never do.
PLACEHOLDER = "<{kind}:{number}>"
TURN = re.compile(r"<turn:((?:[^>\\]|\\.)*)>\n(.*?)</turn>\n", re.S)

PARTS = "array<struct<kind:string,text:string,ref:string,tokens:int>>"
RESULT = (
    "formatted string, loss_start int, loss_end int, n_tokens_expanded long, "
    "attachments array<struct<number:int,kind:string,ref:string,offset:int,tokens:int>>"
)


def escape(text: str) -> str:
    """``text`` without any character that the template gives a meaning; :func:`unescape` undoes it."""
    return text.replace("\\", "\\\\").replace("<", "\\l").replace(">", "\\g")


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\(.)", lambda m: {"l": "<", "g": ">"}.get(m[1], m[1]), text)


class PartVisitor:
    """Flattens typed parts into one string and keeps a record of the attachments."""

    def __init__(self, default_tokens: dict[str, int]):
        self.default_tokens = default_tokens
        self.pieces: list[str] = []
        self.size = 0
        self.attachments: list[dict] = []

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.size += len(piece)

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        (self.visit_text if kind == "text" else self.visit_attachment)(kind, part)

    def visit_text(self, kind: str, part: dict) -> None:
        self.add(escape(part["text"] or ""))

    def visit_attachment(self, kind: str, part: dict) -> None:
        if kind not in self.default_tokens:
            raise ValueError(f"unknown content part: {kind}")
        tokens = part["tokens"] if part["tokens"] is not None and part["tokens"] == part["tokens"] else None
        number = len(self.attachments)
        self.attachments.append({
            "number": number, "kind": kind, "ref": part["ref"], "offset": self.size,
            "tokens": self.default_tokens[kind] if tokens is None else int(tokens),
        })
        self.add(PLACEHOLDER.format(kind=kind, number=number))


def format_turn(role: str | None, parts: list[dict] | None, loss_role: str, default_tokens: dict[str, int]) -> dict:
    """One turn as template text, its loss range (empty unless ``loss_role`` speaks) and attachments."""
    head = HEAD.format(role=escape(role or ""))
    visitor = PartVisitor(default_tokens)
    visitor.size = len(head)
    for part in parts if parts is not None else []:
        visitor.visit(part)
    return {
        "formatted": head + "".join(visitor.pieces) + END,
        "loss_start": len(head),
        "loss_end": visitor.size if role == loss_role else len(head),
        "n_tokens_expanded": sum(a["tokens"] for a in visitor.attachments),
        "attachments": visitor.attachments,
    }


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn in a formatted conversation or fragment."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def format_turns(
    turns: DataFrame,
    role_col: str = "role",
    parts_col: str = "parts",
    result_col: str = "chat",
    loss_role: str = "assistant",
    image_tokens: int = 576,
    audio_tokens: int = 750,
    document_tokens: int = 1024,
) -> DataFrame:
    """Add a struct column with the formatted turn.

    ``parts_col`` holds ``array<struct<kind, text, ref, tokens>>``; kinds are text, image, audio and
    document, and an attachment without a token count gets the default of its kind. The struct has
    ``formatted``, the loss range in code points of it, the attachments and their expanded tokens.

    Null roles, parts and texts count as empty. Repeated turns are formatted each on its own. A column
    that is already called ``result_col`` is replaced; all others pass through.
    """
    defaults = {"image": image_tokens, "audio": audio_tokens, "document": document_tokens}

    @pandas_udf(RESULT)
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for roles, parts in batches:
            yield pd.DataFrame(
                [format_turn(r, p, loss_role, defaults) for r, p in zip(roles, parts)],
                columns=["formatted", "loss_start", "loss_end", "n_tokens_expanded", "attachments"],
            )

    return turns.withColumn(result_col, run(F.col(role_col).cast("string"), F.col(parts_col).cast(PARTS)))
