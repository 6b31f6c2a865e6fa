"""DataFrame transformations that turn raw lines into fact table rows."""
