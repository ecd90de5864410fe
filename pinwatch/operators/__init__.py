"""DataFrame-to-DataFrame transformations, independent of storage paths.

Arguments are named for the table they expect:

- `rows`: the raw feeds in a common schema, from `feed_rows.union_feeds`
- `panel`: one row per pincode and month, from `panel.build_master_panel`
- `scored`: the panel with its scores, from `panel.score_panel`
- `profiles`: one row per pincode with flags and cut-offs, from `profiles.profile_pincodes`
- `features`: mean scores of the high-volume pincodes, from `features.pin_features`
"""
