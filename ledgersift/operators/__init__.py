"""DataFrame-to-DataFrame transformations. Operators do not take file paths.

Most are lazy. Those that need to inspect their input first, such as exact samples and curves,
trigger Spark jobs when called and may materialize intermediate results in the shared directory.
"""
