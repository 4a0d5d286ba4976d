"""Track money rotating between stock-market themes. Jobs hand their results to each other through a workspace."""

import logging
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from themetide.errors import MissingInput, ThemetideError
from themetide.operators.responses import judge_responses
from themetide.plans import collect, full_run, training
from themetide.plans.dashboard import build_dashboard
from themetide.plans.refresh import refresh_signals
from themetide.plans.replay import replay_history
from themetide.plans.signals import build_signals
from themetide.plans.themes import adopt_cluster_map, cluster
from themetide.plans.update import update_run
from themetide.queries import all_queries
from themetide.session import start_session
from themetide.settings import (
    BROAD_THEMES,
    ClusterSettings,
    CollectSettings,
    ModelSettings,
    RunSettings,
    SignalSettings,
)
from themetide.sources import schemas
from themetide.sources.csv_files import read_cluster_map
from themetide.sources.market import Market
from themetide.sources.scratch import shared_folder
from themetide.sources.workspace import Workspace
from themetide.streaming import stocks, themes
from themetide.streaming.collect import collect_responses
from themetide.streaming.feeds import process_available

FEEDS = ("price_bars", "investor_flows")
STREAMS = (
    "collect",
    "bars",
    "snapshot",
    "pairs",
    "intraday",
    "weekly-flows",
    "alerts",
    "scores",
)


class Jobs:
    """One method per command. Its docstring is the command's help, and the table that it returns is printed."""

    def __init__(self, spark: SparkSession, options: Namespace):
        shared_folder(spark)
        self.spark, self.options = spark, options
        self.market = Market(spark, options.market) if "market" in options else None

    @property
    def workspace(self) -> Workspace:
        return Workspace(self.spark, self.options.workspace, self.market)

    def _settings(self, defaults):
        given = {
            field.name: getattr(self.options, field.name, None)
            for field in fields(defaults)
        }
        return replace(
            defaults,
            **{name: value for name, value in given.items() if value is not None},
        )

    def _run_settings(
        self, clusters: ClusterSettings = ClusterSettings()
    ) -> RunSettings:
        return RunSettings(
            *map(
                self._settings,
                (CollectSettings(), clusters, SignalSettings(), ModelSettings()),
            )
        )

    def _ticker_list(self) -> DataFrame | None:
        if self.options.tickers:
            return self.spark.createDataFrame(
                list(enumerate(self.options.tickers)), schemas.WATCHLIST
            )
        return self.market.table("watchlist") if self.options.watchlist else None

    def collect(self) -> DataFrame:
        """Store the bars and flows that are not stored yet, and list the requests that could not be met."""
        tickers = self._ticker_list()
        responses = self.market.table("vendor_responses")
        settings = self._settings(CollectSettings())
        if tickers is None:
            report = collect.collect_market(
                self.workspace, self.market.table("listings"), responses, settings
            )
        else:
            report = collect.collect_list(self.workspace, tickers, responses, settings)
        return collect.unmet_requests(report)

    def top_up(self) -> DataFrame:
        """Extend the stored tickers by the vendor's days that they lack."""
        return collect.top_up(
            self.workspace,
            self.market.table("vendor_responses"),
            self._settings(CollectSettings()),
        )

    def quarantine(self) -> DataFrame:
        """Set aside the vendor responses that failed, are malformed or hold no data."""
        judged = judge_responses(
            self.market.table("vendor_responses"), self._settings(CollectSettings())
        )
        return (
            collect.quarantine(self.workspace, judged)
            .groupBy("dataset", "reason")
            .count()
        )

    def import_files(self) -> None:
        """Take a cache folder with one Parquet file per ticker and dataset into the store."""
        collect.import_ticker_files(self.workspace, self.options.cache)

    def names(self) -> None:
        """Save the name file for all stored tickers."""
        collect.build_names(self.workspace, self.market.table("security_names"))

    def cluster(self) -> None:
        """Group the stored tickers into themes, and replace the saved cluster map."""
        cluster(self.workspace, self._settings(ClusterSettings()), self.options.as_of)

    def adopt_map(self) -> None:
        """Replace the saved cluster map by a hand-kept one."""
        members = (
            read_cluster_map(self.spark, self.options.csv)
            if self.options.csv
            else self.market.members()
        )
        adopt_cluster_map(self.workspace, members, self.options.min_size)

    def signals(self) -> None:
        """Rebuild the signal table from the saved cluster map."""
        build_signals(self.workspace, settings=self._settings(SignalSettings()))

    def refresh(self) -> None:
        """Store new, late and corrected deliveries, and update the signals that they touch."""
        workspace = self.workspace
        new = Market(self.spark, self.options.deliveries)
        if not any(map(new.has, FEEDS)):
            raise MissingInput(f"There are no prices and no flows in {new.folder}.")
        bars, flows = map(new.table_or_empty, FEEDS)
        refresh_signals(
            workspace,
            workspace.load_cluster_map(),
            bars,
            flows,
            self._settings(SignalSettings()),
        )

    def train(self) -> None:
        """Cross-validate and fit the surge model on the saved signals, and replace the saved model."""
        training.train(
            self.workspace,
            self._settings(ModelSettings()),
            validate=not self.options.skip_validation,
        )

    def retrain(self) -> None:
        """Rebuild the signals from the saved cluster map, then train."""
        training.rebuild_and_train(
            self.workspace,
            self._settings(SignalSettings()),
            self._settings(ModelSettings()),
        )

    def predict(self) -> DataFrame:
        """Rank the themes by their probability of surging next, with the saved signals and model."""
        return training.predict(self.workspace).orderBy("cluster_rank")

    def dashboard(self) -> DataFrame:
        """Save the five tables behind the recommendation page, and list the stock picks."""
        options = self.options
        page = build_dashboard(
            self.workspace,
            options.n_themes,
            options.n_stocks,
            options.start,
            options.end,
        )
        return page.picks.orderBy("pick_rank")

    def run(self) -> DataFrame:
        """Collect, cluster, build signals and train. A ticker list forms five themes by default, and ranks them."""
        tickers = self._ticker_list()
        responses = self.market.table("vendor_responses")
        if tickers is None:
            return full_run.run_market(
                self.workspace,
                self.market.table("listings"),
                responses,
                self._run_settings(),
            )
        ranked = full_run.run_watchlist(
            self.workspace, tickers, responses, self._run_settings(BROAD_THEMES)
        )
        return ranked.orderBy("cluster_rank")

    def update(self) -> DataFrame:
        """Add new listings and days to a saved run, place the unmapped tickers, and rank the themes with its model."""
        inputs = map(self.market.table, ("listings", "vendor_responses"))
        return update_run(self.workspace, *inputs, self._run_settings()).orderBy(
            "cluster_rank"
        )

    def backtest(self) -> DataFrame:
        """Replay the method at past dates on what was known then, and save the picks with their returns."""
        inputs = map(self.market.table, ("price_bars", "investor_flows", "listings"))
        options = self.options
        picks = replay_history(
            *inputs,
            self._run_settings(),
            options.every_months,
            dates_at_once=options.dates_at_once,
        )
        return self.workspace.save_report("backtest", picks).orderBy(
            "as_of", "pick_rank"
        )

    def stream(self) -> None:
        """Keep a table up to date from the files that land in the market folder."""
        workspace = Workspace(self.spark, self.options.workspace)
        history = self._settings(CollectSettings())
        settings = self._settings(SignalSettings())

        def feeds(*names: str) -> list[DataFrame]:
            return [
                self.market.feed(name, self.options.files_per_batch) for name in names
            ]

        members = workspace.load_cluster_map
        stream = {
            "collect": lambda: collect_responses(
                workspace, *feeds("vendor_responses"), history
            ),
            "bars": lambda: stocks.keep_bars(workspace, *feeds("price_bars")),
            "snapshot": lambda: stocks.keep_snapshot(
                workspace, *feeds("price_bars"), settings
            ),
            "pairs": lambda: stocks.keep_pairs(workspace, *feeds(*FEEDS)),
            "intraday": lambda: stocks.keep_intraday_surges(
                workspace, *feeds("price_bars"), settings
            ),
            "weekly-flows": lambda: themes.keep_weekly_flows(
                workspace, *feeds("investor_flows"), members()
            ),
            "alerts": lambda: themes.keep_alerts(
                workspace, *feeds(*FEEDS), members(), settings
            ),
            "scores": lambda: themes.keep_scores(
                workspace, *feeds(*FEEDS), members(), settings
            ),
        }[self.options.name]()
        if self.options.every:
            stream.trigger(processingTime=self.options.every).start().awaitTermination()
        else:
            process_available(stream)

    def compact(self) -> None:
        """Fold appends and corrections into the stored bars, flows and signals; print the folders no longer used."""
        workspace = self.workspace
        for table in (workspace.bars.table, workspace.flows.table, workspace.signals):
            table.compact()
        for path in workspace.superseded_paths():
            print(path)

    def query(self) -> DataFrame | None:
        """Run one ready-made query on the market folder."""
        rows = all_queries()[self.options.name](self.spark, self.options.market)
        return rows.write.parquet(self.options.output) if self.options.output else rows


def _add_settings_arguments(parser: ArgumentParser, kind: type) -> None:
    group = parser.add_argument_group(kind.__name__, kind.__doc__)
    for field in fields(kind):
        flag = "--" + field.name.replace("_", "-")
        if field.type is bool:
            group.add_argument(flag, action="store_const", const=True)
        else:
            parse = date.fromisoformat if field.type is date else field.type
            group.add_argument(flag, type=parse, metavar=str(field.default))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="themetide", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(
        job: Callable, *settings: type, folders: Sequence[str] = ("market", "workspace")
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        own = commands.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        own.set_defaults(job=job)
        for folder in folders:
            own.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        for kind in settings:
            _add_settings_arguments(own, kind)
        return own

    analysis = (ClusterSettings, SignalSettings, ModelSettings)
    for own in (
        command(Jobs.run, CollectSettings, *analysis),
        command(Jobs.collect, CollectSettings),
    ):
        choice = own.add_mutually_exclusive_group()
        choice.add_argument(
            "--tickers", nargs="+", help="collect these instead of the listed market"
        )
        choice.add_argument(
            "--watchlist",
            action="store_true",
            help="collect the watchlist table instead",
        )
    command(Jobs.update, CollectSettings, ClusterSettings, SignalSettings)
    command(Jobs.top_up, CollectSettings)
    command(Jobs.quarantine, CollectSettings)
    command(Jobs.import_files, folders=("cache", "workspace"))
    command(Jobs.names)
    command(Jobs.cluster, ClusterSettings).add_argument(
        "--as-of", type=date.fromisoformat, help="ignore later prices"
    )

    own = command(Jobs.adopt_map)
    own.add_argument(
        "--csv",
        help="a file of ticker and cluster id, to use instead of the theme_members table",
    )
    own.add_argument(
        "--min-size", type=int, default=1, help="drop themes with fewer members"
    )

    command(Jobs.signals, SignalSettings)
    command(Jobs.refresh, SignalSettings, folders=("market", "workspace", "deliveries"))
    own = command(Jobs.train, ModelSettings, folders=("workspace",))
    own.add_argument(
        "--skip-validation", action="store_true", help="fit only the final model"
    )
    command(Jobs.retrain, SignalSettings, ModelSettings)
    command(Jobs.predict, folders=("workspace",))

    own = command(Jobs.dashboard)
    own.add_argument(
        "--n-themes", type=int, default=10, help="themes on the page, 3 to 20"
    )
    own.add_argument("--n-stocks", type=int, default=5, help="stocks to pick, 3 to 20")
    for end in ("--start", "--end"):
        own.add_argument(
            end,
            type=date.fromisoformat,
            help="range of the heatmap and timeline; needs both ends",
        )

    own = command(Jobs.backtest, *analysis)
    own.add_argument(
        "--every-months", type=int, default=3, help="time between decisions"
    )
    own.add_argument(
        "--dates-at-once",
        type=int,
        default=6,
        help="how many decisions are worked out side by side",
    )

    own = command(Jobs.stream, CollectSettings, SignalSettings)
    own.add_argument("name", choices=STREAMS)
    own.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, catch up once and stop",
    )
    own.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )

    command(Jobs.compact, folders=("workspace",))

    own = command(Jobs.query, folders=("market",))
    own.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    own.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder to write the whole result to, as Parquet",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job. Returns the exit status: 1 if it stopped for a reason that the caller can put right."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("themetide").setLevel(logging.INFO)
    try:
        result = options.job(Jobs(start_session(), options))
    except ThemetideError as error:
        print(f"themetide: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(options.show, truncate=False)
    return 0
