"""recordkit: Spark jobs for cleaning, profiling, querying and loading record tables.

The library is organised by layer:

* ``recordkit.functions``  -- Column expressions (coercion, text cleanup, JSON checks).
* ``recordkit.sources``    -- reading inputs, exporting files and the versioned table store.
* ``recordkit.operators``  -- DataFrame -> DataFrame building blocks.
* ``recordkit.plans``      -- the named jobs over the complaint, death-cause, user and index tables.
* ``recordkit.streaming``  -- Structured Streaming versions of the ingest and load jobs.
"""

__version__ = "0.1.0"
