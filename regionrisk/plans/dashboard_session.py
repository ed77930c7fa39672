"""One dashboard session: prepared rows cached once, then every panel of the page per input change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.operators import dashboard


@dataclass
class DashboardInputs:
    week_idx: int | None = None
    search: str = ""
    only_high: bool = False
    country: str | None = None
    admin1: str | None = None


class DashboardSession:
    """Serves the view, counters, markers, top ten and zoom for the current inputs."""

    def __init__(self, report: DataFrame):
        self.rows = dashboard.dashboard_rows(report).cache()

    def refresh(self, inputs: DashboardInputs) -> dict[str, DataFrame]:
        view = dashboard.dashboard_view(self.rows, inputs.week_idx, inputs.search, inputs.only_high).cache()
        top = dashboard.top_risks(view)
        if inputs.country is not None:
            chosen = view.sparkSession.createDataFrame([(inputs.country, inputs.admin1)], "country STRING, admin1 STRING")
        else:
            chosen = top.where(F.col("position") == 1).select("country", "admin1")
        return {
            "view": view,
            "stats": dashboard.dashboard_stats(view),
            "markers": dashboard.dashboard_markers(view),
            "top_risks": top,
            "zoom": dashboard.region_lookup(view, chosen),
        }

    def close(self) -> None:
        self.rows.unpersist()


def dashboard_session(report: DataFrame, changes: list[DashboardInputs]) -> DataFrame:
    """Replay a sequence of input changes; one row per change with its counters, top region and zoom target."""
    sess = DashboardSession(report)
    spark = report.sparkSession
    out = None
    for i, inp in enumerate(changes, start=1):
        p = sess.refresh(inp)
        st, zoom, top = p["stats"], p["zoom"], p["top_risks"]
        row = spark.range(1).select(
            F.lit(i).alias("change"),
            F.lit(inp.week_idx).cast("int").alias("week_index"),
            F.lit(inp.search).alias("search"),
            F.lit(inp.only_high).alias("only_high"),
            st.select("week_label").scalar().alias("week_label"),
            st.select("regions").scalar().alias("regions"),
            st.select("high").scalar().alias("high"),
            st.select("at_risk").scalar().alias("at_risk"),
            p["markers"].select(F.count(F.lit(1))).scalar().alias("markers"),
            top.where(F.col("position") == 1).select(F.concat_ws("|", "country", "admin1")).scalar().alias("top_region"),
            zoom.select(F.first("lat")).scalar().alias("zoom_lat"),
            zoom.select(F.first("lon")).scalar().alias("zoom_lon"),
        )
        out = row if out is None else out.unionByName(row)
    return out
