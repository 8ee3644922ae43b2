import hashlib

import pytest

from cohortline.llm import fingerprints as fp
from tests.llm import corpus


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_every_row_is_compared_with_its_edit_and_the_next(spark, partitions):
    data = [r for r in dict((r[0], r) for r in corpus.rows()).values()] + [(None, "without id", None, None, None)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    got = {r.doc_id: r for r in fp.compare_with_edits(corpus.frame(spark, data)).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    data.sort(key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    assert len(got) == len(data)
    for (i, text, *_), (_, after, *_) in zip(data, data[1:] + data[:1]):
        text, after, row = text or "", after or "", got[i]
        k = len(text) // 3
        changed = text[:len(text) - k] + after[:k]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fp.fingerprint(text), fp.fingerprint(changed))
        assert row.near_next == fp.likeness(fp.fingerprint(text), fp.fingerprint(after))
        assert 0 <= row.near_edited <= 1


def test_edits_are_nearer_than_other_texts():
    texts = [corpus.prose(i, 400) for i in range(120)]
    found = [fp.fingerprint(t) for t in texts]
    near = sorted(fp.likeness(f, fp.fingerprint(fp.edited(t, u))) for f, t, u in zip(found, texts, texts[1:]))
    far = sorted(fp.likeness(f, g) for f, g in zip(found, found[1:]))
    assert near[6] > far[-6]
    assert fp.likeness(found[0], found[0]) == 1


def test_repeated_rows_and_empty_table(spark):
    rows = [(5, "same text", "", "", 0)] * 3 + [(None, None, "", "", 0)] * 2
    assert fp.compare_with_edits(corpus.frame(spark, rows)).count() == 5
    assert fp.compare_with_edits(corpus.frame(spark, [])).collect() == []
