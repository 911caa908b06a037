"""Job inputs, extended with the derived lookups and features shared across jobs."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.defaults import MONTH_COL
from tillcast.operators.dimensions import (
    Dimensions,
    build_big_category_lookup,
    join_items_to_categories,
    build_city_lookup,
)
from tillcast.operators.windows import build_pair_features
from tillcast.sources.inputs import Inputs
from tillcast.sources.scratch import materialize


class Retail(Inputs):
    """Lazily loaded retail inputs and lookups. Only the inputs that a job accesses need to exist."""

    @cached_property
    def categorised_items(self) -> DataFrame:
        """Lookup of ``(item_id, item_category_id)`` for items whose category is in the categories table."""
        return join_items_to_categories(self.items, self.categories)

    @cached_property
    def item_lookup(self) -> DataFrame:
        """Lookup of ``(item_id, item_category_id, big_category)`` for items whose category is in the categories table."""
        return join_items_to_categories(
            self.items, build_big_category_lookup(self.categories, self.dictionaries)
        )

    @cached_property
    def cities(self) -> DataFrame:
        return build_city_lookup(self.shops)

    @cached_property
    def dimensions(self) -> Dimensions:
        return Dimensions(self.item_lookup, self.cities)

    def stored_pairs(self, last_month: int) -> DataFrame:
        """Materialize the pair features and ``first_month`` so that training and scoring share one sales scan."""
        return materialize(
            build_pair_features(
                self.sales,
                self.dimensions,
                last_month,
                F.min(MONTH_COL).alias("first_month"),
            )
        )
