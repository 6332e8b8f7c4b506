"""Merges and streams: any split into loads or batches gives the full rebuild, and
reapplying or restarting changes nothing."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from compare import canonical, differences
from jobs_by_name import job
from rows import ITEM_SCHEMA, ORDER_SCHEMA, item, order
from starmart.plans import sales
from starmart.plans.merge import merge_loads, order_lines_store, orders_store
from starmart.sources.tables import CONTACT_FIELDS, ITEM_FIELDS, ORDER_FIELDS
from starmart.streaming import jobs as live

ORDERS = [order("1", status="pending", loaded=1), order("1", status="completed", loaded=5),
          order(" 2", order_date="2024-03-01", loaded=2), order("2", order_date="bad", loaded=4),
          order("3", loaded=3), order("3", loaded=3), order("4", discount="15%", loaded=6),
          order("", loaded=6), order("5", order_date="2024-2-9", loaded=2)]
ITEMS = [item("a", "1", loaded=1), item("a", "1", qty="4", loaded=7), item("b", "3", qty="0", loaded=3),
         item("c", "4", price="$9", loaded=6), item("d", "404", loaded=2), item("e", "5", loaded=1)]


def test_merge_equals_full_clean(spark, scratch):
    raw = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    full = canonical(sales.clean_orders(raw).collect())
    store = orders_store(spark, f"{scratch}/orders")
    assert canonical(merge_loads(store, raw).collect()) == full
    version = store.version()
    assert canonical(merge_loads(store, raw).collect()) == full
    assert store.version() == version


def test_merge_finds_late_loads_and_added_rows(spark, scratch):
    # load 5 first, then load 3 and more rows of load 5, with another partition setting
    steps = [[order("1", loaded=5)], [order("1", loaded=5), order("2", loaded=3)],
             [order("1", loaded=5), order("2", loaded=3), order("3", loaded=5), order("1", status="cancelled", loaded=5)]]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for k, rows in enumerate(steps):
            spark.conf.set("spark.sql.shuffle.partitions", 4 + 3 * k)
            raw = spark.createDataFrame(rows, ORDER_SCHEMA)
            got = merge_loads(orders_store(spark, f"{scratch}/orders"), raw)
            assert canonical(got.collect()) == canonical(sales.clean_orders(raw).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_monthly_state_follows_an_order_back_and_forth(spark, scratch):
    from starmart.plans.live_revenue import MonthlyRevenueState
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    no_lines = spark.createDataFrame([], ITEM_SCHEMA)
    totals = []
    try:
        for version, status in enumerate(["completed", "cancelled", "completed"], start=1):
            spark.conf.set("spark.sql.shuffle.partitions", 3 + version)
            state = MonthlyRevenueState(spark, f"{scratch}/state")
            lines = spark.createDataFrame([item("a", "1", qty="1", price="10.00", loaded=1)], ITEM_SCHEMA) if version == 1 else no_lines
            state.apply(spark.createDataFrame([order("1", status=status, discount="0", loaded=version)], ORDER_SCHEMA), lines, version)
            totals.append([str(r.monthly_net_revenue) for r in state.monthly_revenue().collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert totals == [["10.00"], [], ["10.00"]]


def test_line_merge_removes_failed_keys(spark, scratch):
    raw = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    store = order_lines_store(spark, f"{scratch}/lines")
    got = merge_loads(store, raw)
    assert canonical(got.collect()) == canonical(sales.clean_order_items(raw).collect())


def _write_batches(folder, name, fields, batches):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        cols = list(zip(*rows)) if rows else [[] for _ in range(len(fields) + 1)]
        table = pa.table({f: pa.array(list(c), pa.string()) for f, c in zip(fields, cols[:-1])}
                         | {"loaded_at": pa.array(list(cols[-1]), pa.timestamp("us"))})
        pq.write_table(table, os.path.join(folder, f"{name}_{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"{name}_{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))


def test_orders_stream_in_batches_with_late_rows(spark, scratch):
    # newest copies first, older copies arrive later in the stream
    batches = [ORDERS[1::2], ORDERS[0::2]]
    folder = f"{scratch}/in"
    _write_batches(folder, "raw_orders", ORDER_FIELDS, batches)
    expected = canonical(sales.clean_orders(spark.createDataFrame(ORDERS, ORDER_SCHEMA)).collect())
    stream = live.read_stream(spark, folder, "raw_orders", ORDER_FIELDS)
    assert canonical(live.orders_latest(stream, f"{scratch}/state").collect()) == expected
    stream = live.read_stream(spark, folder, "raw_orders", ORDER_FIELDS)
    assert canonical(live.orders_latest(stream, f"{scratch}/state").collect()) == expected


def test_monthly_revenue_stream(spark, scratch):
    folder = f"{scratch}/in"
    _write_batches(folder, "raw_orders", ORDER_FIELDS, [ORDERS[:4], ORDERS[4:]])
    _write_batches(folder, "raw_order_items", ITEM_FIELDS, [ITEMS[3:], ITEMS[:3]])
    o = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    i = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    expected = canonical(sales.monthly_revenue(sales.fact_sales(sales.clean_order_items(i),
                                                                sales.clean_orders(o))).collect())
    got = live.monthly_revenue_live(live.read_stream(spark, folder, "raw_orders", ORDER_FIELDS),
                                    live.read_stream(spark, folder, "raw_order_items", ITEM_FIELDS),
                                    f"{scratch}/state")
    assert canonical(got.collect()) == expected


def test_monthly_state_small_batches_with_moves_and_replays(spark, scratch):
    from starmart.plans.live_revenue import MonthlyRevenueState
    orders = ORDERS + [order("7", order_date="2024-05-05", loaded=3), order("7", status="cancelled", loaded=9)]
    # line "m" first belongs to order 1, then moves to order 7, then back to order 5
    items = ITEMS + [item("m", "1", price="11.00", loaded=2), item("m", "7", price="12.00", loaded=4),
                     item("m", "5", price="13.00", loaded=10)]
    o_all = spark.createDataFrame(orders, ORDER_SCHEMA)
    i_all = spark.createDataFrame(items, ITEM_SCHEMA)
    expected = canonical(sales.monthly_revenue(sales.fact_sales(sales.clean_order_items(i_all),
                                                                sales.clean_orders(o_all))).collect())
    state = MonthlyRevenueState(spark, f"{scratch}/state")
    empty_o = spark.createDataFrame([], ORDER_SCHEMA)
    empty_i = spark.createDataFrame([], ITEM_SCHEMA)
    batches = [(spark.createDataFrame(orders[k:k + 2], ORDER_SCHEMA), empty_i) for k in range(0, len(orders), 2)] + \
              [(empty_o, spark.createDataFrame(items[k:k + 2], ITEM_SCHEMA)) for k in range(0, len(items), 2)]
    for version, (o, i) in enumerate(batches, start=1):
        state.apply(o, i, version)
        if version == 5:
            state.apply(o, i, version)  # a replayed batch changes nothing
    assert canonical(state.monthly_revenue().collect()) == expected


def test_streams_read_tables_of_many_part_files(spark, data_root, scratch):
    for name in ("raw_orders", "raw_order_items", "raw_contacts"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    for stream, batch in (("orders_stream_latest", "clean_orders"), ("monthly_revenue_stream", "monthly_revenue"),
                          ("conversion_by_channel_stream", "conversion_by_channel")):
        got, expected = job(stream)(spark, scratch), job(batch)(spark, f"{data_root}/sf0.001")
        assert differences(map(tuple, got.collect()), map(tuple, expected.select(got.columns).collect())) == ([], []), stream


def test_streams_take_all_new_files_at_once(spark, scratch):
    from starmart.plans.warehouse import lasting_path
    contact = tuple("1" for _ in CONTACT_FIELDS)
    rows = {"raw_orders": (ORDERS, ORDER_FIELDS), "raw_order_items": (ITEMS, ITEM_FIELDS), "raw_contacts": ([(*contact, ORDERS[0][-1])] * 3, CONTACT_FIELDS)}
    for name, (found, fields) in rows.items():
        _write_batches(f"{scratch}/{name}.parquet", "part", fields, [found[:1], found[1:2], found[2:]])
    for stream, folder in (("orders_stream_latest", "orders_latest/_checkpoint"), ("monthly_revenue_stream", "monthly_revenue/_checkpoint"),
                           ("conversion_by_channel_stream", "conversion_by_channel/_seen")):
        job(stream)(spark, scratch).collect()
        offsets = f"{lasting_path(spark, scratch, 'streams')}/{folder}/offsets".removeprefix("file:")
        sources = [line for name in os.listdir(offsets) if name.isdigit() for line in open(f"{offsets}/{name}") if "logOffset" in line]
        assert sources and all('"logOffset":0' in line for line in sources), stream


def test_contacts_repeated_in_later_batches_count_once(spark, scratch):
    base = dict.fromkeys(CONTACT_FIELDS, "1") | {"month": "may", "y": "yes", "contact": "cellular"}
    row = lambda **changed: (*(base | changed).values(), ORDERS[0][-1])
    # "1", "11" and "11", "1" are the same text end to end, but different contacts.
    _write_batches(scratch, "raw_contacts", CONTACT_FIELDS, [[row(), row(age="11")], [row(), row(job="11")], [row(contact=None), row(y="no")]])
    stream = live.read_stream(spark, scratch, "raw_contacts", CONTACT_FIELDS)
    got = live.conversion_by_channel_live(stream, f"{scratch}/state").collect()
    assert [tuple(r)[:3] for r in got] == [("cellular", 4, 3)]
