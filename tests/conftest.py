from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import get_data_dir, write_source
from tillworks.operators.frames import create_literal_df
from tillworks.plans.catalog import REPORT, Catalog
from tillworks.plans.models import build_models
from tillworks.session import get_session
from tillworks.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # Tests run many short queries, so limiting the JIT to the C1 compiler is faster.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sources(tmp_path_factory) -> dict[str, str]:
    """Return the source directories for the sample, edge-case and empty datasets."""
    return {
        "sample": get_data_dir("sf0.01"),
        "awkward": write_source(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_source(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def built(spark, sources, tmp_path_factory) -> Callable[[str], tuple[str, str]]:
    """Return a lookup of a dataset's source and warehouse paths, building its models only once."""
    warehouses: dict[str, str] = {}

    def get_or_build(name: str) -> tuple[str, str]:
        if name not in warehouses:
            warehouse_dir = str(tmp_path_factory.mktemp(f"warehouse-{name}"))
            build_models(spark, sources[name], warehouse_dir)
            warehouses[name] = warehouse_dir
        return sources[name], warehouses[name]

    return get_or_build


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def report_of(spark, sources) -> Callable[..., DataFrame]:
    """Return a factory for wide order tables; each dict overrides a default delivered order."""
    columns = Catalog(spark, sources["empty"])[REPORT].dtypes
    defaults = {
        "customer_id": "c",
        "customer_unique_id": "u",
        "customer_state": "KV",
        "customer_segment": "One Time",
        "order_status": "delivered",
        "ordered_at": "2024-03-04 10:00:00",
        "is_delivered": True,
        "days_to_deliver": 5,
        "delivery_speed_tier": "Fast",
        "total_freight": 10,
        "total_order_value": 100,
        "primary_category": "toys",
        "primary_payment_type": "boleto",
        "total_payment_value": 100,
        "order_year": 2024,
        "order_month_num": 3,
        "order_day_of_week": 1,
    }

    def make_report_df(*orders: dict) -> DataFrame:
        rows = (
            {"order_id": f"o{n}", **defaults, **overrides}
            for n, overrides in enumerate(orders)
        )
        return create_literal_df(
            spark, rows, ", ".join(f"{name} {dtype}" for name, dtype in columns)
        )

    return make_report_df


@pytest.fixture
def crash_on(monkeypatch):
    """Return a context manager that injects and expects a crash before or after a table publish."""

    @contextmanager
    def simulate_crash(table: str, after_publishing: bool = False) -> Iterator[None]:
        original_publish = Warehouse.publish

        def publish_with_failure(self, draft, *args, **kwargs):
            if draft.table != table or after_publishing:
                original_publish(self, draft, *args, **kwargs)
            if draft.table == table:
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Warehouse, "publish", publish_with_failure)
            yield

    return simulate_crash
