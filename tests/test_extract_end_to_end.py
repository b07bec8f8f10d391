"""From source systems to a published star: a database, document pages, a store service, a CSV and a
JSON document are extracted into feeds, then loaded, checked and published."""

import json
import os
import tempfile

from starfold.plans import pipeline, reports
from starfold.plans.extract import FeedSources, extract_feeds
from starfold.schemas import RAW_SCHEMAS
from starfold.sources import documents
from starfold.sources.sinks import write_jdbc
from tests.test_integrity import clean_feeds


def test_sources_to_published_star(spark):
    scratch = tempfile.mkdtemp(prefix="run-")
    feeds = clean_feeds()
    url = "jdbc:derby:memory:starfold_extract;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for name in ("legacy_users", "orders_table"):
        write_jdbc(spark.createDataFrame(feeds[name], RAW_SCHEMAS[name]), url, name, props)
    os.makedirs(f"{scratch}/cards")
    header = "card_number|expiry_date|card_provider|date_payment_confirmed"
    body = "\n".join("|".join(r[2:]) for r in feeds["card_details"])
    with open(f"{scratch}/cards/cards.txt", "w") as f:
        f.write(f"{header}\n{body}\f{header}\n")
    bodies = {int(r[0]): r[3] for r in feeds["store_responses"]}
    with open(f"{scratch}/products.csv", "w") as f:
        f.write(",product_name,product_price,weight,category,EAN,date_added,uuid,removed,product_code\n")
        for r in feeds["product_rows"]:
            f.write(",".join(str(x) for x in r) + "\n")
    with open(f"{scratch}/times.json", "w") as f:
        json.dump([dict(zip([c.name for c in RAW_SCHEMAS["date_details"].fields], r)) for r in feeds["date_details"]], f)
    sources = FeedSources(
        database_url=url, database_properties=props,
        catalog_query="SELECT TABLENAME AS table_name FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'",
        database_partitions=2,
        card_documents=f"{scratch}/cards/*.txt", card_extractor=documents.paged_text_extractor(),
        store_count=len(bodies), store_fetch=lambda i: (200, bodies[i]),
        products_csv=f"{scratch}/products.csv", sale_times_json=f"{scratch}/times.json")
    written = extract_feeds(spark, sources, f"{scratch}/feeds")
    assert set(written) == set(RAW_SCHEMAS)
    summary = {r.table_name: (r.rows, r.published)
               for r in pipeline.run_full_load(spark, f"{scratch}/feeds", f"{scratch}/warehouse").collect()}
    assert summary == {"dim_users": (2, True), "dim_card_details": (2, True), "dim_store_details": (2, True),
                       "dim_products": (2, True), "dim_date_times": (3, True), "orders_table": (3, True)}
    star = pipeline.published_star(spark, f"{scratch}/warehouse")
    assert [tuple(r) for r in reports.stores_by_country(star.stores).collect()] == [("GB", 2)]
