"""feedyard: Spark jobs that load ERP report feeds into analytics tables.

The package reads raw OData/Atom report feeds (as live pages or as recorded
feed tables), scopes them by calendar window or fiscal period, cleans and
types them with built-in Spark expressions, and publishes them as period
reloads or whole snapshots. On top of the loaded feeds it provides the sales,
order, delivery, inventory and logistics analytics a reporting team runs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
