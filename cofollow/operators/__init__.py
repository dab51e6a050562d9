"""DataFrame transformations that turn raw input lines into ranked lists."""
