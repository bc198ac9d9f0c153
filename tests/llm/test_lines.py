from __future__ import annotations

from hashlib import sha256

import pytest

from llm_texts import prose
from portolan.llm.line_dedup import alike, fuzzy_lines


def test_lines_against_brute_force(make_docs, odd_rows):
    lines = [prose(n, 40 + n) for n in range(12)]
    changed = [line.replace("dawn", "dusk", 1) for line in lines[:6]] + [line + " end" for line in lines[3:9]]
    rows = [*odd_rows, (50, "\n".join(lines)), (51, "\n".join([*changed, "", "  "])), (49, lines[0] + "\nab\nab"), (52, "ab")]
    placed = [(i, n, line) for i, text in rows for n, line in enumerate((text or "").split("\n"), 1) if line.strip(" ")]
    texts = sorted({line for _, _, line in placed})
    low = {t: t for t in texts}
    links = [(a, b) for a in texts for b in texts if a < b and alike(a, b) >= 0.8]
    for _ in texts:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    order = lambda p: (p[0] is not None, p[0] or 0, p[1])
    keep = {}
    for p in sorted(placed, key=order):
        keep.setdefault(low[p[2]], p[:2])
    found = fuzzy_lines(make_docs(rows)).collect()
    assert sorted(str((r.doc_id, r.line_no, (r.keep_doc_id, r.keep_line_no))) for r in found) == sorted(
        str((i, n, keep[low[line]])) for i, n, line in placed)
    assert sum(r.kept for r in found) == len(keep)


def test_pairs_within_a_crowd(make_docs):
    """Lines of one form that are nearly alike, each with a single line that is."""
    form = "".join(sha256(b"form %d" % n).hexdigest() for n in range(5))
    lines = [form[:100] + sha256(b"%d" % n).hexdigest()[:30] + form[130:300] for n in range(150)]
    assert 0.7 < alike(lines[0], lines[1]) < 0.8
    found = fuzzy_lines(make_docs([(n, f"{line}\n{line} end") for n, line in enumerate(lines)])).collect()
    assert sorted((r.doc_id, r.line_no) for r in found if r.kept) == [(n, 1) for n in range(150)]


def test_links_within_a_crowd(make_docs):
    """Many lines of one form, of which each is alike by just enough to one other."""
    form = "".join(sha256(b"form %d" % n).hexdigest() for n in range(5))[:300]
    own = lambda n: "".join(chr(0x4E00 + 50 * n + k) for k in range(26))
    lines = [form[:100] + own(n) + form[126:] for n in range(150)]
    others = [form[:100] + own(n)[:2] + own(n + 150)[2:] + form[126:] for n in range(150)]
    assert alike(lines[0], lines[1]) < 0.8 < alike(lines[0], others[0]) < 0.82
    found = fuzzy_lines(make_docs([(n, f"{a}\n{b}") for n, (a, b) in enumerate(zip(lines, others))])).collect()
    assert sorted((r.doc_id, r.line_no) for r in found if r.kept) == [(n, 1) for n in range(150)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n \n")]])
def test_no_lines(make_docs, rows):
    assert fuzzy_lines(make_docs(rows)).count() == 0
