"""The jobs. Each takes a session and `data_dir`, the folder of its tables, and returns a DataFrame.

Jobs that write also take `out_dir`. Jobs that share an `out_dir` see each other's results, and
an `out_dir` can be given to any job as its `data_dir`. See `ratebook.sources.warehouse`.
"""
