"""Jobs that write data to storage.

Each entry point takes a session, an input directory and a warehouse root, and returns its main
result read back from the warehouse. The root defaults to a new directory in the cluster's shared
storage. The `write_*` steps stage changes in a transaction, so they can be published together.
"""
