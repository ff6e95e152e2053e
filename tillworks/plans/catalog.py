"""Model definitions, their dependencies, and the catalog that resolves tables by name."""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import marts, staging
from tillworks.operators.frames import Save, unsaved
from tillworks.sources.storage import COMPRESSION_CODEC, ScratchSpace
from tillworks.sources.warehouse import MissingTableError, Warehouse

SHOP_FACT = "fct_orders"
REPORT = "rpt_market_orders"
BUYERS = "dim_market_customers"
ACCOUNTS = "customer_accounts"


@dataclass(frozen=True)
class Model:
    """A table that ``build`` derives from the tables named in ``inputs``.

    If ``saves`` is set, ``build`` takes a ``save`` function to materialise a small table it reads
    twice. A full build buckets the model by ``bucket_by``, the key of its last shuffle. If
    ``joins_buckets`` is set, it also passes ``in_buckets`` to tell ``build`` whether its bucketed
    inputs can be read as bucketed tables.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    saves: bool = False
    bucket_by: str | None = None
    joins_buckets: bool = False

    def apply(
        self, inputs: Iterable[DataFrame], save: Save, **parameters: int
    ) -> DataFrame:
        return self.build(
            *inputs, **parameters, **({"save": save} if self.saves else {})
        )


# Models are listed in dependency order.
SHOP_MODELS = {
    "stg_orders": Model(staging.stg_orders, ("raw_orders",)),
    "stg_customers": Model(staging.stg_customers, ("raw_customers",)),
    SHOP_FACT: Model(marts.fct_orders, ("stg_orders", "stg_customers"), saves=True),
}
MARKET_MODELS = {
    "stg_market_orders": Model(staging.stg_market_orders, ("raw_market_orders",)),
    "stg_market_customers": Model(
        staging.stg_market_customers, ("raw_market_customers",)
    ),
    "stg_market_order_items": Model(
        staging.stg_market_order_items, ("raw_market_order_items",)
    ),
    "stg_market_order_payments": Model(
        staging.stg_market_order_payments, ("raw_market_order_payments",)
    ),
    "stg_market_products": Model(
        staging.stg_market_products,
        ("raw_market_products", "raw_market_category_translation"),
    ),
    "stg_market_sellers": Model(staging.stg_market_sellers, ("raw_market_sellers",)),
    BUYERS: Model(
        marts.dim_market_customers,
        (ACCOUNTS, "stg_market_orders"),
        bucket_by=marts.BUYER_KEY,
    ),
    "dim_market_products": Model(marts.dim_market_products, ("stg_market_products",)),
    "dim_market_sellers": Model(marts.dim_market_sellers, ("stg_market_sellers",)),
    "dim_market_payments": Model(
        marts.dim_market_payments, ("stg_market_order_payments",), bucket_by="order_id"
    ),
    "fct_market_orders": Model(
        marts.fct_market_orders,
        ("stg_market_orders", "stg_market_order_items", "dim_market_products"),
        bucket_by="order_id",
        joins_buckets=True,
    ),
    REPORT: Model(
        marts.rpt_market_orders,
        ("fct_market_orders", ACCOUNTS, BUYERS, "dim_market_payments"),
        partition_by=("order_year",),
        joins_buckets=True,
    ),
}
MODELS = SHOP_MODELS | MARKET_MODELS
# Adds an intermediate table shared by two models. A build computes it once but does not publish it.
DERIVED_MODELS = MODELS | {
    ACCOUNTS: Model(marts.customer_accounts, ("stg_market_customers",))
}


def raw_inputs(name: str) -> set[str]:
    """Return the raw tables that a table depends on, directly or transitively."""
    return (
        set().union(*map(raw_inputs, DERIVED_MODELS[name].inputs))
        if name in DERIVED_MODELS
        else {name}
    )


def get_raw_versions(store: Warehouse, name: str) -> dict[str, str]:
    """Return the current versions of a model's raw inputs, which builds record as metadata."""
    return {table: store.version(table) for table in raw_inputs(name)}


class Catalog:
    """Per-job access to the raw tables, logs and models.

    A model that is not materialised is computed from its inputs, unless a quality gate blocks it.
    Each table is opened once, so everything a job derives from it uses the same snapshot.

    ``views`` lists the models that ``find`` treats as existing even when not materialised. It
    defaults to no models when a warehouse is given, and to all models otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None,
        warehouse: str | None = None,
        views: Collection[str] | None = None,
    ) -> None:
        self.spark = spark
        self.store = Warehouse(spark, warehouse, source)
        self._views = (() if warehouse else MODELS) if views is None else views
        self._opened: dict[str, DataFrame] = {}
        self._computed: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name in DERIVED_MODELS and not self.store.exists(name):
                if self.store.is_withheld(name):
                    raise MissingTableError(
                        f"table {name} has not passed its quality gate yet"
                    )
                self._opened[name] = self.derive(name)
                self._computed.add(name)
            else:
                self._opened[name] = self.store.read(name)
        return self._opened[name]

    def find(self, name: str) -> DataFrame | None:
        """Return the table, or ``None`` if it does not exist."""
        try:
            return (
                self[name] if name in self._views or self.store.exists(name) else None
            )
        except MissingTableError:
            return None

    def visible_rows(self, name: str) -> DataFrame:
        """Return a model, or an empty DataFrame with its schema while a quality gate blocks it."""
        is_blocked = self.store.is_withheld(name) and not self.store.exists(name)
        return self.derive(name).limit(0) if is_blocked else self[name]

    def find_all(self, names: Collection[str]) -> dict[str, DataFrame | None]:
        return {name: self.find(name) for name in names}

    def derive(self, name: str, save: Save = unsaved, **parameters: int) -> DataFrame:
        """Recompute a model from its inputs, whether or not it is materialised."""
        model = DERIVED_MODELS[name]
        return model.apply(map(self.current, model.inputs), save, **parameters)

    def current(self, name: str) -> DataFrame:
        """Return an up-to-date table, recomputing a materialised model if its raw inputs changed."""
        metadata = self.store.notes(name) if name in MODELS else {}
        if metadata and metadata["versions"] != get_raw_versions(self.store, name):
            return self.derive(name, **metadata["parameters"])
        return self[name]

    def shop_fact_for_counting(self) -> DataFrame:
        """Return the shop fact table if materialised, else its weighted form (no join fan-out)."""
        if self.store.exists(SHOP_FACT):
            return self[SHOP_FACT]
        return marts.build_weighted_fct_orders(
            self["stg_orders"], self["stg_customers"]
        )

    @contextmanager
    def computed_once(
        self, name: str, columns: Collection[str] = ("*",), steps: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Yield a table whose ``columns`` can be read repeatedly without recomputation.

        A model that is not materialised is written to scratch space and read from there within the
        block. The same applies to ``steps``, the reused upstream tables, given in dependency order.
        """
        df = self[name]
        if name not in self._computed:
            yield df
            return
        lazy_tables = {
            table: self[table] for table in (*steps, name) if table in self._computed
        }
        with ScratchSpace(self.spark) as scratch:
            try:
                for table in lazy_tables:
                    df = self.derive(table).selectExpr(
                        *(columns if table == name else ["*"])
                    )
                    self._opened[table] = scratch.save(
                        df, compression=COMPRESSION_CODEC
                    )
                    self._computed.remove(table)
                yield self._opened[name]
            finally:
                self._opened.update(lazy_tables)
                self._computed.update(lazy_tables)


def open_table(
    name: str, spark: SparkSession, source: str, warehouse: str | None
) -> DataFrame:
    """Open a table by name, as a shortcut for single-table queries."""
    return Catalog(spark, source, warehouse)[name]
