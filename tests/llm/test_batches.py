import pyarrow.compute as pc
from pyspark.sql.functions import col

from tests.llm.support import collect_by_id, documents
from waybill.llm.batches import CHUNK_BYTES, text_of, with_computed_columns


def test_computed_columns_align_with_rows_across_chunks(spark):
    texts = [
        None,
        "a" * (CHUNK_BYTES + 1),
        "",
        "b" * CHUNK_BYTES,
        "cc",
        "d" * (3 * CHUNK_BYTES),
    ]

    def measure_chunk(chunk, doc_ids):
        return pc.binary_length(chunk), doc_ids, [len(chunk)] * len(chunk)

    input_cols = [text_of("text"), col("doc_id")]
    output_schema = "bytes int, number int, together int"
    result_df = with_computed_columns(
        documents(spark, texts).coalesce(1), input_cols, output_schema, measure_chunk
    )
    rows_by_id = collect_by_id(result_df.drop("text"))
    assert [rows_by_id[doc_id]["bytes"] for doc_id in range(len(texts))] == [
        len(text or "") for text in texts
    ]
    assert all(
        row["number"] == doc_id and row["together"] < len(texts)
        for doc_id, row in rows_by_id.items()
    )
