"""Test that jobs tolerate invalid UTF-8: operators that decode text replace malformed bytes with U+FFFD."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgrid.llm import jobs
from tests.llm.support import to_multiset, generate_text


def write_corpus(output_dir, marker):
    """Write a corpus with ``marker`` in every text. The corruption, toxic word and password are synthetic test data."""

    def to_string_array(values):
        return pa.array(
            [value.encode().replace(b"#", marker) for value in values], pa.binary()
        ).view(pa.string())

    ids = list(range(40))
    nulls = pa.nulls(40, pa.string())
    texts = [
        f"#{generate_text(n, 30 if n else 4000)} #password=Zq7{n:09}x {'zwonk ' * (n % 2)}#"
        for n in ids
    ]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": to_string_array(texts),
            "lang": nulls,
            "source": nulls,
            "n_chars": nulls,
        },
        "labels": {"doc_id": ids, "toxic": [n % 2 for n in ids]},
        "pages": {
            "page_id": ids,
            "url": nulls,
            "html": to_string_array(f"<article><p>{text}" for text in texts),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "job", [jobs.toxicity_scores, jobs.piece_ids, jobs.page_texts, jobs.secrets_report]
)
def test_treats_malformed_byte_as_replacement_character(spark, tmp_path_factory, job):
    malformed_dir = write_corpus(tmp_path_factory.mktemp("broken"), b"\xff")
    valid_dir = write_corpus(tmp_path_factory.mktemp("mended"), "\ufffd".encode())
    actual = job(spark, malformed_dir).collect()
    assert len(actual) == 40
    assert to_multiset(actual) == to_multiset(job(spark, valid_dir).collect())
