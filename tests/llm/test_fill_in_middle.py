"""Rearranged texts against plain string work, and exact round trips through compressed frames."""

import hashlib
import re

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tickstats.llm import fill_in_middle as fim

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def opened(frames):
    return b"".join(zstandard.ZstdDecompressor().decompress(f) for f in frames).decode()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aZ é<P>S\n\U0001f600東"), max_size=60), st.integers(0, 70), st.integers(0, 70), st.sampled_from(["psm", "spm"]), st.integers(1, 9))
def test_frames_cut_anywhere(text, a, b, form, size):
    text = text.replace("<P>", "").replace("<S>", "").replace("<M>", "")
    before, fim.FRAME_BYTES = fim.FRAME_BYTES, size
    try:
        units, frames = fim.split_frames(text)
    finally:
        fim.FRAME_BYTES = before
    parts = UNIT.findall(text)
    assert units == len(parts)
    a, b = sorted((min(a, units), min(b, units)))
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    prefix_chars, middle_chars, output = fim.arrange(frames, units, form, (b, a), fim.MARKS)
    assert (prefix_chars, middle_chars) == (len(prefix), len(middle))
    assert opened(output) == (f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert opened(fim.restore(output, form)) == text


def test_documents_with_odd_rows(spark, odd_docs, no_docs, tmp_path):
    marked = odd_docs.limit(1).selectExpr("300L doc_id", "'a <S> b' text", "lang", "source", "row_key", "Slot", "extra")
    docs = odd_docs.union(marked)
    fim.store_frames(docs, f"{tmp_path}/frames", marks=fim.MARKS)
    rows = fim.with_digests(fim.fill_in_middle(spark, f"{tmp_path}/frames", changed_percent=100)).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted(r.restored_sha256 for r in rows) == sorted(digest(r.text) for r in docs.collect())
    forms = {r.id: r.form for r in rows}
    assert forms[3] == forms[4] == forms[300] == "plain" and forms[7] != "plain"
    assert all((r.prefix_chars is None) == (r.form == "plain") for r in rows)
    fim.store_frames(no_docs, f"{tmp_path}/none")
    assert fim.fill_in_middle(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("percent", [0, 100])
def test_shares_are_kept(spark, odd_docs, tmp_path, percent):
    fim.store_frames(odd_docs, f"{tmp_path}/frames")
    forms = {r.form for r in fim.fill_in_middle(spark, f"{tmp_path}/frames", changed_percent=100, suffix_first_percent=percent).collect()}
    assert forms == {"plain", "spm" if percent else "psm"}
