"""Reports on small made-up tables with cases that landed data rarely holds."""

from tidepool.plans import orders, telemetry


def test_mysql_statements_double_quotes_and_backslashes(spark, tmp_path):
    rows = [("shop.orders", 0, i, None, 0, None, bytearray(value.encode())) for i, value in enumerate(["7:a'b\\c:+250", "7::x", " "])]
    schema = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert [tuple(r) for r in orders.orders_mysql_script(spark, str(tmp_path)).collect()] == [
        (7, "replace into orders(order_id,order_no,order_price) values(7,'a''b\\\\c',250)")]


def test_a_late_reading_connects_two_trips(spark, tmp_path):
    times = [595_000, 615_000, 1_300_000, 605_000]  # the last one lies between the first two, across a bucket
    rows = [(i, "f", i, f"(1,{10 * i},{t / 1000},{t})") for i, t in enumerate(times)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string").write.parquet(f"{tmp_path}/telemetry_lines.parquet")
    assert sorted(tuple(r) for r in telemetry.car_trips(spark, str(tmp_path)).collect()) == [
        (1, 595_000, 615_000, 3, 20.0, 30, 3.6), (1, 1_300_000, 1_300_000, 1, 0.0, 20, None)]
