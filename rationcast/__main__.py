from rationcast.cli import main

main()
