"""Render conversations for training, with a mask over the tokens that count for the loss.

A turn is written ``<|role|>text<|end|>``. Inside a text a backslash comes before every
backslash and splits every ``<|``, so texts can't forge a turn and reading gives back what
was written. The whole conversation is encoded once; the tokens' offsets are then placed
among the sorted turn spans by binary search.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.byte_bpe import shared_file
from barloom.llm.texts import map_rows

END = "<|end|>"
#: A marker; backslashes escape the character after them.
MARKER = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>", re.DOTALL)
LEARNED_ROLE = "assistant"


def escape_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_role(role: str) -> str:
    """Also keeps a role named ``end`` apart from the end marker."""
    role = role.replace("\\", "\\\\").replace("|", "\\|")
    return "\\" + role if role == "end" else role


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The conversation as one text, and start and end of every learned text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape_role(role)}|>", escape_text(text)
        parts += head, body, END
        if role == LEARNED_ROLE:
            spans += at + len(head), at + len(head) + len(body)
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns, role, start = [], "", 0
    for marker in MARKER.finditer(formatted):
        if marker[0] == END:
            turns.append((role, unescape(formatted[start:marker.start()])))
        else:
            role, start = unescape(marker[1]), marker.end()
    return turns


def token_mask(offsets: np.ndarray, spans: list[int]) -> np.ndarray:
    """Which tokens lie in a span? A place is inside where it has passed an odd number of borders."""
    starts = np.searchsorted(np.asarray(spans), offsets[:, 0], side="right")
    return (starts % 2 == 1) & (offsets[:, 1] > offsets[:, 0])


def masked_text(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> str:
    """What the masked tokens cover; characters of several tokens count once."""
    parts, done = [], 0
    for start, end in offsets[mask].tolist():
        if end > done:
            parts.append(formatted[max(start, done):end])
            done = end
    return "".join(parts)


def chat_tokenizer(data: bytes):
    """The tokenizer, made to split before and after markers, so that no token spans a border."""
    from tokenizers import Regex, Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.encode_special_tokens = True
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(r"<\|(?:[^\\|]|\\(?:.|\n))*\|>"), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False)])
    return tokenizer


def format_chats(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``ids``, ``offsets`` and ``loss_mask``.

    ``ids`` are packed little-endian 32-bit integers, ``offsets`` such pairs (start and end
    of each token in code points) and ``loss_mask`` has a byte per token, 1 in assistant
    texts. Turns are ordered by ``turn``, then role and text; repeated rows are repeated
    turns. A null text or role is empty. Rows with a null ``conv_id`` form one conversation.
    Columns other than the four named are not read.
    """
    tokenizer_file = shared_file(conversations.sparkSession, tokenizer_path)
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def make():
        tokenizer = chat_tokenizer(tokenizer_file.value)

        def row(conv_id, turns):
            formatted, spans = render([(t["role"], t["text"]) for t in turns])
            encoded = tokenizer.encode(formatted, add_special_tokens=False)
            offsets = np.array(encoded.offsets, "<u4").reshape(-1, 2)
            mask = token_mask(offsets, spans)
            return (conv_id, formatted, np.array(encoded.ids, "<u4").tobytes(),
                    offsets.tobytes(), mask.astype("u1").tobytes())
        return row

    return map_rows(turns, "conv_id long, formatted string, ids binary, offsets binary, "
                           "loss_mask binary", ["conv_id", "turns"], make)


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: their turns, and the text under the loss mask."""
    def row(conv_id, text, offsets, mask):
        learned = masked_text(text, np.frombuffer(offsets, "<u4").reshape(-1, 2),
                              np.frombuffer(mask, "u1").astype(bool))
        turns = [{"role": role, "text": said} for role, said in read_turns(text)]
        return conv_id, len(text), turns, unescape(learned)

    return map_rows(formatted, "conv_id long, formatted_chars long, "
                               "turns array<struct<role:string,text:string>>, loss_text string",
                    ["conv_id", "formatted", "offsets", "loss_mask"], lambda: row)


def chat_report(conversations: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Turn and loss digests of formatted conversations, taken from what was read back.

    ``tokenizer_path`` defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(conversations, path)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
