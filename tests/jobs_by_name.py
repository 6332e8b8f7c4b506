"""Look up a job by its query name across the job modules."""

from starmart.jobs import analytics, campaign, pipeline, quality, reports, sales

MODULES = (sales, campaign, reports, quality, pipeline, analytics)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
