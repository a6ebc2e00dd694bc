"""grackle: batch analytics on Spark DataFrames.

Four families of jobs, each a set of plain DataFrame-to-DataFrame functions:

* link graphs from dumped wiki pages, ranked by PageRank in adjacency,
  lagged and sparse-matrix forms (``operators.links``, ``operators.graph``,
  ``operators.pagerank``, ``operators.ranking``);
* word counts and heavy hitters over text lines (``operators.words``);
* per-station temperature means over daily station readings
  (``operators.weather``);
* a random-forest presence classifier over wide checklist CSV lines
  (``operators.checklists``, ``operators.forest``).

``sources`` reads and writes the files, ``plans`` wires the operators into
end-to-end jobs and ``streaming`` keeps results current as files arrive.
"""

__version__ = "0.1.0"
