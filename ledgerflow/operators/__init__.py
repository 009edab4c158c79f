"""DataFrame-to-DataFrame operators of the payment flow and its reports."""
