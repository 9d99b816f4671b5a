"""Export jobs that build audiences and sync them to a mailing group."""
