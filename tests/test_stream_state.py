"""How the streams keep their state."""

import os

from margelle.streaming import order_streams
from margelle.streaming.state import STATE_PARTITIONS


def test_state_has_few_parts_whatever_the_session_shuffles_into(spark, tmp_path):
    texts = ("rep", "gross_amount", "final_amount", "discount_amount", "unit_costs", "line_totals", "quantities")
    spark.range(60).selectExpr(
        "id div 20 export_id", "id line_no", "timestamp_seconds(id) exported_at", "string(id % 20) reference",
        "if(id < 40, 'valide', 'expedie') state", *[f"'1' {c}" for c in texts],
    ).write.parquet(f"{tmp_path}/source")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = order_streams.start_order_state_stream(
            spark, f"{tmp_path}/source", f"{tmp_path}/versions", f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(f"{tmp_path}/checkpoint/state/0") if name.isdigit()]
    assert len(parts) == STATE_PARTITIONS
    states = order_streams.orders_per_current_state(spark, f"{tmp_path}/versions").collect()
    assert [tuple(r) for r in states] == [("expedie", 20)]
