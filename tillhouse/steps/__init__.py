"""Individual job steps that can run standalone on the extract in `data_dir`.

They call the same code as the full jobs and are useful for inspecting intermediate results or benchmarking a step.
"""
