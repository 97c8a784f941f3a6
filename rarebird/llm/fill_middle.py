"""Fill-in-the-middle texts: a document is cut in three and its middle moved to the end.

A model trained on such texts learns to write what belongs between two given
parts.  Cuts lie between lines, so the middle is made of whole lines.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One match of a whole text; group 1 keeps every one of its lines.
LINES = regex.compile(r"([^\n]*\n|[^\n]+)*")
#: The regex library keeps about 100 bytes for each repetition, so longer texts are matched in parts.
LONGEST_MATCH = 1 << 20

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
RESULT = ["n", "form", "output", "prefix_chars", "middle_chars"]


def line_ends(text: str) -> list[int]:
    """Where each line of a text ends, its line break included."""
    if len(text) <= LONGEST_MATCH:
        return LINES.fullmatch(text).ends(1)
    ends, start = [], 0
    while start < len(text):
        stop = start + LONGEST_MATCH
        stop = len(text) if stop >= len(text) else text.rfind("\n", start, stop) + 1 or text.find("\n", stop) + 1 or len(text)
        ends += LINES.fullmatch(text, start, stop).ends(1)
        start = stop
    return ends


def cut_and_move(text: str | None, doc_id: str | None, seed: int, percent: int, spm_percent: int,
                 marks: tuple[str, str, str]) -> tuple[int, str, str, int | None, int | None]:
    """One document's ``RESULT``: lines, form, new text, and the characters of its prefix and middle."""
    text = text or ""
    ends = line_ends(text)
    n = len(ends)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or chosen % 100 >= percent or any(m in text for m in marks):
        return n, PLAIN, text, None, None
    a, b = ([0, *ends][k] for k in sorted((first % (n + 1), second % (n + 1))))
    p, s, m = marks
    if order % 100 < spm_percent:
        return n, SPM, f"{s}{text[b:]}{p}{text[:a]}{m}{text[a:b]}", a, b - a
    return n, PSM, f"{p}{text[:a]}{s}{text[b:]}{m}{text[a:b]}", a, b - a


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100,
                   spm_percent: int = 50, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``docs`` with n (lines), form, output, prefix_chars and middle_chars added.

    ``percent`` of the documents are cut after two random lines, which a hash
    of ``seed`` and the document's ``key`` picks, the same in every run.  Form
    ``psm`` puts the parts in the order prefix, suffix, middle; form ``spm``,
    which ``spm_percent`` of those cut get, starts with the suffix.  Each part
    follows its mark.  All others stay as they are (form ``plain``, no
    character counts): documents not chosen, empty or null texts, which give
    an empty output with n = 0, and texts that hold a mark, since they could
    not be told from marks set here.

    ``restored_text`` gives the original back.  Rows that repeat an id are cut
    at lines of the same numbers, rows without one as if it were empty.
    Columns of ``docs`` named like an added one are replaced.
    """
    if len({m[:1] for m in marks} | {""}) != 2 or any(m[0] in m[1:] for m in marks) or len(set(marks)) != 3:
        raise ValueError("marks must differ, and begin with one character that they hold nowhere else")

    @F.pandas_udf("n long, form string, output string, prefix_chars long, middle_chars long")
    def moved(texts: pd.Series, ids: pd.Series) -> pd.DataFrame:
        cut = partial(cut_and_move, seed=seed, percent=percent, spm_percent=spm_percent, marks=marks)
        rows = pd.DataFrame([cut(t, i) for t, i in zip(texts, ids)], columns=RESULT)
        return rows.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    kept = [c for c in docs.columns if c not in RESULT]
    result = moved(F.col(text), F.col(key).cast("string"))
    columns = F.struct(*[F.col(c) for c in kept]).alias("doc")
    return docs.select(columns, result.alias("moved")).select("doc.*", *[F.col("moved")[c].alias(c) for c in RESULT])


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    p, s, m = (rf"\Q{x}\E" for x in marks)
    return (
        F.when(form == PSM, F.regexp_replace(output, f"(?s)^{p}(.*?){s}(.*?){m}(.*)$", "$1$3$2"))
        .when(form == SPM, F.regexp_replace(output, f"(?s)^{s}(.*?){p}(.*?){m}(.*)$", "$2$3$1"))
        .otherwise(output)
    )
