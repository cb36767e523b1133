"""Jobs over the stored summaries, checked against a brute-force pass over the collected rows."""

import unicodedata

import pytest

from feedback_digest.plans import summary_jobs

from oracle import spark_rows


# Unicode white space: tab to carriage return, space, next line, no-break space, ogham space,
# the en quad to hair space range, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
SPACES = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
          + "\u2028\u2029\u202f\u205f\u3000")


def _label(text):
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip(SPACES).lower()


def _expected_drift(stored):
    by_sku = {}
    for row in stored:
        themes = sorted({lab for lab in (_label(t) for t in (row["key_themes"] or [])) if lab})
        by_sku.setdefault(row["sku"], []).append((row["summary_date"], themes))
    out = {}
    for sku, items in by_sku.items():
        items.sort()
        for (prev_date, prev), (date, cur) in zip(items, items[1:]):
            union = set(cur) | set(prev)
            overlap = len(set(cur) & set(prev)) / len(union) if union else None
            out[(sku, date)] = (prev_date, cur, prev, sorted(set(cur) - set(prev)),
                                sorted(set(prev) - set(cur)), overlap)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_theme_drift_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    stored = summary_jobs.dedupe_same_day_summaries(spark, path).collect()
    want = _expected_drift(stored)
    got = {}
    for sku, date, prev_date, themes, prev, added, dropped, overlap in spark_rows(
            summary_jobs.summary_theme_drift(spark, path)):
        got[(sku, date)] = (prev_date, list(themes), list(prev), sorted(added), sorted(dropped),
                            overlap)
    assert got.keys() == want.keys()
    for key, value in want.items():
        g = got[key]
        assert g[:5] == value[:5], key
        assert (g[5] is None and value[5] is None) or abs(g[5] - value[5]) < 1e-12, key
