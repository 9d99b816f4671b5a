"""Ready-made jobs.

A job takes a session and a data folder and returns its result as a DataFrame. Where settings matter
it also takes ``config``. A job that writes tables puts them in ``out_dir``, or else in a new place
in the shared folder.
"""
