"""DataFrame -> DataFrame operators. None of them knows about pipelines or
wells; the jobs in :mod:`linepack.plans` compose them."""
