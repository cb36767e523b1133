"""Small tables of made-up rows, written as the service's own tables are."""

from feedback_digest import schemas

SCHEMAS = {"reviews": schemas.REVIEWS, "product_list": schemas.PRODUCT_LIST, "model_replies": schemas.MODEL_REPLIES,
           "summary_history": schemas.SUMMARIES, "stop_terms": schemas.STOP_TERMS}


def write_tables(spark, folder, **rows) -> str:
    """One table for each schema in ``folder``; tables not given are empty."""
    for name, schema in SCHEMAS.items():
        given = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows.get(name, [])]
        spark.createDataFrame(given, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def review(review_id, sku="A", rating=5, comment="text", day=None, at=None, user=None) -> dict:
    return {"review_id": review_id, "sku": sku, "user_id": user, "rating": rating, "comment": comment,
            "review_date": day, "ingested_at": at}
