"""Formatting chats with typed content into training texts.

A message's content is a list of parts: text, image, audio or document. A
visitor flattens them in order; text is written out, anything else leaves a
placeholder and is recorded as an attachment, with its place and the number of
tokens that the placeholder stands for. Turns are marked with control strings,
and whatever looks like one inside a text is escaped, so the chat can be read
back from the formatted text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from math import ceil, isfinite

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.session import ship_package

TURN, END = "<|turn|>", "<|end|>"
PATCH = 28  # pixels along the side of an image patch, one token each
AUDIO_TOKENS = 25  # a second
PAGE_TOKENS = 1_000
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def text_part(text: Column) -> Column:
    """A content list with one text part."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.alias("ref"), nothing.alias("width"),
                            nothing.alias("height"), nothing.alias("seconds"), nothing.alias("pages")).cast(PART))


def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` gives it back."""
    return text.replace("\\", "\\\\").replace("|", "\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


class ChatWriter:
    """Visits the parts of a chat and writes them down."""

    def __init__(self, loss_roles: Iterable[str]):
        self.loss_roles = frozenset(loss_roles)
        self.pieces: list[str] = []
        self.length = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"type": part["type"], "ref": part["ref"], "start": self.length, "tokens": tokens})
        self.write(f"<|{part['type']}|>")

    def visit_text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self.attach(part, max(1, ceil((part["width"] or 0) / PATCH) * ceil((part["height"] or 0) / PATCH)))

    def visit_audio(self, part: dict) -> None:
        seconds = part["seconds"] or 0
        self.attach(part, max(1, ceil(seconds * AUDIO_TOKENS)) if isfinite(seconds) else 1)

    def visit_document(self, part: dict) -> None:
        self.attach(part, max(1, (part["pages"] or 0) * PAGE_TOKENS))

    def visit_turn(self, turn: dict) -> None:
        role = turn["role"] or ""
        self.write(TURN + escape(role).replace("\n", "\\n") + "\n")
        for part in turn["content"] or ():
            if part is None or part["type"] is None:
                continue
            visit = getattr(self, f"visit_{part['type']}", None)
            if visit is None:
                raise ValueError(f"unknown content type {part['type']!r}")
            start = self.length
            visit(part)
            if role in self.loss_roles and part["type"] == "text" and self.length > start:
                if self.loss and self.loss[-1]["end"] == start:
                    start = self.loss.pop()["start"]
                self.loss.append({"start": start, "end": self.length})
        self.write(END + "\n")


def format_chats(messages: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 content_col: str = "content", loss_roles: Iterable[str] = ("assistant",)) -> DataFrame:
    """One row per chat: ``(chat, formatted, loss, attachments)``.

    Messages are put in order of their turn; equal turns follow by role and
    content, null turns come first. ``loss`` lists the spans (code points, end
    exclusive) of what the model shall learn to write. A null role is an empty
    one, null content and null texts are empty, repeated messages stay, and the
    messages with a null chat id form one chat. Null parts and parts without a type
    are passed over; one of another type than text, image, audio or document is an
    error. Sizes that are missing or no finite number count as the least. Placeholders
    of attachments are never in ``loss``: a model writes text only.
    """
    ship_package(messages.sparkSession)
    loss_roles = tuple(loss_roles)
    kind = ("struct<formatted:string,loss:array<struct<start:int,end:int>>,"
            "attachments:array<struct<type:string,ref:string,start:int,tokens:int>>>")

    @F.arrow_udf(kind)
    def write(chats: pa.Array) -> pa.Array:
        rows = []
        for turns in chats.to_pylist():
            writer = ChatWriter(loss_roles)
            for turn in turns:
                writer.visit_turn(turn)
            rows.append({"formatted": "".join(writer.pieces), "loss": writer.loss, "attachments": writer.attachments})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        attachment = pa.struct([("type", pa.string()), ("ref", pa.string()), ("start", pa.int32()), ("tokens", pa.int32())])
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("loss", pa.list_(span)),
                                         ("attachments", pa.list_(attachment))]))

    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(content_col).alias("content"))
    return (messages.groupBy(chat_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select(chat_col, write("turns").alias("f")).select(chat_col, "f.*"))


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of a formatted chat; attachments stay as placeholders."""
    for role, text in _TURN.findall(formatted):
        yield unescape(role), unescape(text)


def chat_digests(chats: DataFrame, chat_col: str = "conv_id") -> DataFrame:
    """What can be read back from formatted chats, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss
    spans, put together.
    """
    ship_package(chats.sparkSession)

    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>")
    def digest(formatted: pa.Array, loss: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(formatted.to_pylist(), loss.to_pylist()):
            turns = list(read_turns(text))
            learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                         "loss_chars": len(learnt), "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(),
                         "formatted_chars": len(text)})
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return chats.select(chat_col, digest("formatted", "loss").alias("d")).select(chat_col, "d.*")
