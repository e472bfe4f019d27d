"""Invoice fields from recognised-form JSON: fixed line positions of the first page.

A form-recognition result lists the text lines of each page; the invoice layout puts each
field on a known line. The positions are arguments; the preset is the layout below.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxspark.functions.columns import NUMBER_PATTERN
from rxspark.session import run_folder
from rxspark.sources.tables import read_table

# Invoice layout: field name and its 0-based line on the first page.
INVOICE_LINES = (("transactionid", 1), ("customerid", 11), ("productid", 16), ("productprice", 17),
                 ("quantity", 18), ("totalcharges", 19))
# Money as printed on the invoice, e.g. $8,791.38.
MONEY_FORMAT = "$999,999,999,999.99"

WORD = T.StructType([T.StructField("text", T.StringType())])
LINE = T.StructType([T.StructField("text", T.StringType()), T.StructField("words", T.ArrayType(WORD))])
PAGE = T.StructType([T.StructField("lines", T.ArrayType(LINE))])
FORM_SCHEMA = T.StructType([T.StructField("analyzeResult", T.StructType([
    T.StructField("readResults", T.ArrayType(PAGE))]))])


def invoice_fields(forms: DataFrame, lines=INVOICE_LINES) -> DataFrame:
    """One row per form: its file name, the text fields, and the money fields as decimals.

    ``get`` returns NULL for a missing line or word instead of failing the job.
    """
    page = F.get(F.col("analyzeResult.readResults"), 0)
    out = [F.element_at(F.split(F.input_file_name(), "/"), -1).alias("filename")]
    for name, pos in lines:
        out.append(F.get(F.get(page["lines"], pos)["words"], 0)["text"].alias(name))
    df = forms.select(*out)
    return df.withColumns({
        "price": F.try_to_number(F.col("productprice"), F.lit(MONEY_FORMAT)),
        "total": F.try_to_number(F.col("totalcharges"), F.lit(MONEY_FORMAT)),
    })


def extract_invoice_fields(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Reads recognised-form JSON (one document per line), extracts the fields, stores
    them as gzipped JSON in ``out`` and returns them."""
    forms = spark.read.schema(FORM_SCHEMA).json(path)
    fields = invoice_fields(forms)
    fields.write.mode("overwrite").option("compression", "gzip").json(out)
    return spark.read.schema(fields.schema).json(out)


def money(text: Column) -> Column:
    """A printed amount without its dollar sign and thousands commas; NULL if that is no number."""
    plain = F.regexp_replace(text, "[$,]", "")
    return F.when(plain.rlike(NUMBER_PATTERN), plain.try_cast("decimal(18,2)"))


def whole_number(text: Column) -> Column:
    """Digits as a number; text with anything else, such as a letter misread for a digit, gives NULL."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def product_prices(documents: DataFrame) -> DataFrame:
    """``product_id`` and ``list_price`` of the newest complete document of each product."""
    doc = F.try_parse_json("document")
    rows = documents.select("document_id", F.try_variant_get(doc, "$.ProductId", "bigint").alias("product_id"),
                            F.try_variant_get(doc, "$.Price", "decimal(18,2)").alias("price")).dropna()
    return rows.groupBy("product_id").agg(F.max_by("price", "document_id").alias("list_price"))


def recognised_fields(forms: DataFrame) -> DataFrame:
    """The six fields of every recognised form, typed. A form that is NULL or no valid JSON has none."""
    text = {name: F.try_variant_get("parsed", f"$.analyzeResult.readResults[0].lines[{line}].words[0].text", "string")
            for name, line in INVOICE_LINES}
    return forms.select("invoice_id", F.try_parse_json("form").alias("parsed")).select(
        "invoice_id", text["transactionid"].alias("transaction_id"), text["customerid"].alias("customer_id"),
        whole_number(text["productid"]).alias("product_id"), money(text["productprice"]).alias("price"),
        whole_number(text["quantity"]).alias("quantity"), money(text["totalcharges"]).alias("total"))


def check_invoices(fields: DataFrame, prices: DataFrame) -> DataFrame:
    """Adds ``list_price`` and ``status``: the first fault that keeps an invoice from being booked, or ``ok``."""
    read = ["transaction_id", "customer_id", "product_id", "price", "quantity", "total"]
    first = fields.groupBy("transaction_id").agg(F.min("invoice_id").alias("first_id"))
    status = (F.when(F.array_contains(F.array(*[F.col(c).isNull() for c in read]), True), "unreadable")
              .when(F.col("invoice_id") > F.col("first_id"), "repeated")
              .when(F.col("list_price").isNull(), "unknown product")
              .when(F.col("price") != F.col("list_price"), "wrong price")
              .when(F.col("total") != F.col("price") * F.col("quantity"), "wrong total").otherwise("ok"))
    return (fields.join(first, "transaction_id", "left").join(prices, "product_id", "left")
            .select("invoice_id", *read, "list_price", status.alias("status")))


def reconcile_invoices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Checks scanned invoices against the product list and their own arithmetic.

    Writes the good ones to ``booked``, the others with their original form to ``quarantine``, and returns all.
    """
    out = out or run_folder(spark, "reconcile_invoices")
    forms = read_table(spark, root, "invoice_forms")
    recognised_fields(forms).write.mode("overwrite").parquet(os.path.join(out, "fields"))
    fields = spark.read.parquet(os.path.join(out, "fields"))
    check_invoices(fields, product_prices(read_table(spark, root, "product_documents"))) \
        .write.mode("overwrite").parquet(os.path.join(out, "checked"))
    checked = spark.read.parquet(os.path.join(out, "checked"))
    checked.where("status = 'ok'").drop("status").write.mode("overwrite").parquet(os.path.join(out, "booked"))
    (checked.where("status <> 'ok'").select("invoice_id", "status").join(forms, "invoice_id")
     .write.mode("overwrite").parquet(os.path.join(out, "quarantine")))
    return checked


_FIELD_SQL = "json_extract_string(f, '$.analyzeResult.readResults[0].lines[{}].words[0].text')"
_MONEY_SQL = "TRY_CAST(replace(replace({}, '$', ''), ',', '') AS DECIMAL(18,2))"
_WHOLE_SQL = "CASE WHEN regexp_full_match({0}, '[0-9]+') THEN TRY_CAST({0} AS BIGINT) END"
RECONCILE_INVOICES_SQL = f"""
WITH d AS (SELECT document_id, CASE WHEN json_valid(document) THEN document END AS j FROM product_documents),
 q AS (SELECT document_id, (j ->> '$.ProductId')::BIGINT AS product_id, (j ->> '$.Price')::DECIMAL(18,2) AS p FROM d),
 k AS (SELECT product_id, arg_max(p, document_id) AS list_price FROM q WHERE p IS NOT NULL GROUP BY 1),
 v AS (SELECT invoice_id, CASE WHEN json_valid(form) THEN form END AS f FROM invoice_forms),
 x AS (SELECT invoice_id, {_FIELD_SQL.format(1)} AS transaction_id, {_FIELD_SQL.format(11)} AS customer_id,
              {_WHOLE_SQL.format(_FIELD_SQL.format(16))} AS product_id, {_MONEY_SQL.format(_FIELD_SQL.format(17))} AS price,
              {_WHOLE_SQL.format(_FIELD_SQL.format(18))} AS quantity, {_MONEY_SQL.format(_FIELD_SQL.format(19))} AS total FROM v)
SELECT x.*, list_price, CASE
    WHEN transaction_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR price IS NULL OR quantity IS NULL OR total IS NULL
      THEN 'unreadable'
    WHEN invoice_id > min(invoice_id) OVER (PARTITION BY transaction_id) THEN 'repeated'
    WHEN list_price IS NULL THEN 'unknown product' WHEN price <> list_price THEN 'wrong price'
    WHEN total <> price * quantity THEN 'wrong total' ELSE 'ok' END AS status
FROM x LEFT JOIN k USING (product_id)
"""
