"""What-if scenarios that reprice a catalog using user-supplied daily rates per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    isnull,
    lit,
    product,
    when,
)

from basketline.functions.dates import date_range, span_bounds
from basketline.functions.prices import is_finite, is_valid_price
from basketline.operators.joins import lookup_join, repartition_for_fanout
from basketline.operators.matching import get_date_span
from basketline.schemas import QUOTE_SCHEMA
from basketline.sources.scratch import checkpoint
from basketline.sources.tables import conform_to_schema


class Scenario:
    """A pricing scenario with one rate per category and date, spanning the first to the last rate date."""

    def __init__(self, rates: DataFrame):
        self._rates = rates
        self._days = date_range(*span_bounds(get_date_span(rates)))

    def calendar(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``date`` in the scenario's span."""
        return df.withColumn("date", explode(self._days))

    def product_rates(self, catalog: DataFrame) -> DataFrame:
        """Return the category rate for every product and date, or null where it is missing."""
        grid = self.calendar(
            repartition_for_fanout(
                catalog.select("product_id", "category_id"), "product_id"
            )
        )
        return self._with_rates(grid).select(
            "product_id", "date", "category_id", "rate"
        )

    def category_rates(self, catalog: DataFrame) -> DataFrame:
        """Return the product count and rate (null if missing) for every catalog category and date."""
        categories = catalog.groupBy("category_id").agg(
            count("*").alias("product_count")
        )
        return self._with_rates(self.calendar(categories))

    def growth(self) -> DataFrame:
        """Compute the compounded price ``factor`` for categories that have a valid rate on every date."""
        category_window = Window.partitionBy("category_id")
        rate = col("rate")
        return (
            self._rates.filter((rate > -1) & is_finite(rate))
            .select(
                "category_id",
                "date",
                product(1 + rate).over(category_window.orderBy("date")).alias("factor"),
                (count("*").over(category_window) == array_size(self._days)).alias(
                    "complete"
                ),
            )
            .filter("complete")
            .drop("complete")
        )

    def prices(self, catalog: DataFrame, *extra_cols: str) -> DataFrame:
        """Compute daily prices for each product that can be repriced. Compounding starts on the first day."""
        products = catalog.filter(is_valid_price("start_price")).select(
            "product_id", "category_id", "start_price", *extra_cols
        )
        grid = self.calendar(repartition_for_fanout(products, "product_id"))
        return lookup_join(
            grid, checkpoint(self.growth()), ["category_id", "date"]
        ).select(
            "product_id",
            "date",
            "category_id",
            (col("start_price") * col("factor")).alias("price"),
            *extra_cols,
        )

    def quotes(self, catalog: DataFrame) -> DataFrame:
        """Generate raw quotes from the simulated prices and planned sales, for runs without a real feed."""
        products = catalog.withColumnRenamed("base_sales", "sales")
        quote_cols = {"price": F.round("price", 4), "change_date": col("date")}
        return conform_to_schema(
            self.prices(products, "name", "sales").withColumns(quote_cols), QUOTE_SCHEMA
        )

    def rejected_products(self, catalog: DataFrame) -> DataFrame:
        """Return the products excluded from ``prices``, with a rejection reason of "start_price" or "rate"."""
        covered_categories = (
            self.growth().select("category_id", lit(True).alias("covered")).distinct()
        )
        reason = when(~is_valid_price("start_price"), "start_price").when(
            isnull("covered"), "rate"
        )
        return (
            lookup_join(catalog, covered_categories, ["category_id"], "left")
            .select("product_id", "category_id", reason.alias("reason"))
            .dropna(subset=["reason"])
        )

    def category_facts(self, catalog: DataFrame) -> DataFrame:
        """Build one fact per category and date, yielding the same index as the full repriced catalog.

        Products in a category share a growth factor and have constant sales. They are equivalent to a
        single item whose price is that factor and whose sales are their total revenue at start prices.
        """
        category_revenue = (
            catalog.filter(is_valid_price("start_price") & (col("base_sales") > 0))
            .groupBy("category_id")
            .agg(F.sum(col("start_price") * col("base_sales")).alias("sales"))
        )
        return (
            self.growth()
            .withColumnRenamed("factor", "price")
            .join(category_revenue, "category_id")
        )

    def _with_rates(self, grid: DataFrame) -> DataFrame:
        return lookup_join(grid, self._rates, ["category_id", "date"], "left")
