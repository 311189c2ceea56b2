"""End-to-end jobs. Each takes a SparkSession and its input paths, and returns a DataFrame."""

import inspect

from shelfmatch.plans import approximate, corpus, linking, quality, refresh

# Register every public function in these modules as a job that runs on a directory of tables.
TABLE_JOBS = {
    name: function
    for module in (corpus, linking, quality, approximate, refresh)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
